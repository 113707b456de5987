"""Helpers to persist intermediate results against executor loss and run independent jobs concurrently."""

from __future__ import annotations

import contextvars
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.sources.folders import ManagedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders_lock = threading.RLock()
# This process's temporary folders for intermediate results, keyed by shared folder.
_managed_folders: dict[str, ManagedFolder] = {}
# Cleanup callbacks to run when the innermost active step exits.
_step_cleanup: contextvars.ContextVar[ExitStack | None] = contextvars.ContextVar(
    "step_cleanup", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    If none is set, local mode falls back to a temporary folder. On a cluster this raises instead,
    because a local temporary folder would not be shared between nodes.
    """
    sc = spark.sparkContext
    with _folders_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="playmart-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/playmart/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def dropping_intermediates() -> Iterator[None]:
    """Scope a step so that everything it materialises or checkpoints is deleted on exit.

    Use as a context manager or decorator. Only data written to tables may be read afterwards.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_step_cleanup.reset, _step_cleanup.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and gives the optimiser accurate size statistics to compare with the
    broadcast threshold. The files are kept until the step or the application ends.
    """
    spark = df.sparkSession
    folder = _get_managed_folder(spark)
    name = uuid.uuid4().hex
    _register_step_cleanup(lambda: folder.remove(name))
    df.write.parquet(folder.path(name))
    return spark.read.schema(df.schema).parquet(folder.path(name))


def materialize_with_metric(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return a SQL aggregate observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.expr(f"{agg_expr} AS value"))),
        observation.get["value"],
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving partitioning and row order within partitions."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    sc = df.sparkSession.sparkContext
    checkpoints = getattr(sc._jvm, "org.apache.spark.rdd.ReliableRDDCheckpointData")
    _register_step_cleanup(
        lambda: checkpoints.cleanCheckpoint(
            sc._jsc.sc(), checkpointed_df._jdf.logicalPlan().rdd().id()
        )
    )
    return checkpointed_df


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` concurrently for a small number of items, so short jobs don't queue behind long ones.

    Waits for all jobs to finish before returning or raising. Results are in input order.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument jobs with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _register_step_cleanup(callback: Callable[[], None]) -> None:
    if cleanup := _step_cleanup.get():
        cleanup.callback(callback)


def _get_managed_folder(spark: SparkSession) -> ManagedFolder:
    with _folders_lock:
        shared_folder = get_shared_folder(spark)
        if shared_folder not in _managed_folders:
            _managed_folders[shared_folder] = ManagedFolder(
                spark, f"{shared_folder}/playmart", "temporary"
            )
            _managed_folders[shared_folder].remove_at_exit()
        return _managed_folders[shared_folder]
