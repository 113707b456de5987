"""Replay archived data through a stream to rebuild its tables or test a change on historical data.

Rows land as files in a small number of batches. The stream stops after each batch and resumes
from its checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playmart.operators.joins import union_all
from playmart.plans.load import LoadOptions
from playmart.runtime import new_scratch_path, map_concurrently
from playmart.sources.files import add_files, write_json_lines
from playmart.sources.folders import Folder
from playmart.sources.json_records import (
    LOG_SOURCE,
    log_source_from_jsonpaths,
    stream_records,
)
from playmart.sources.warehouse import Warehouse
from playmart.streaming.epochs import BatchHandler, start
from playmart.streaming.live import Landing, follow

REPLAY_BATCH_COUNT = 3


def replay_records(
    records: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Stream archived (path, line_no, record) rows as JSON files. Records from one file arrive in the same batch."""

    def write_batch(batch_index: int, output_dir: str) -> None:
        write_json_lines(
            records.filter(f"pmod(crc32(path), {num_batches}) = {batch_index}"),
            output_dir,
        )

    _replay_in_batches(
        write_batch,
        lambda landing_uri: stream_records(warehouse.spark, landing_uri),
        handler,
        warehouse,
        num_batches,
    )


def replay_landing(
    stream_name: str,
    logs: DataFrame,
    songs: DataFrame,
    warehouse: Warehouse,
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Run a live stream over archived records landed at their original paths: all songs first, then logs in batches.

    Log columns are mapped through a JSONPaths file.
    """
    spark = warehouse.spark
    replay_folder = Folder(spark, new_scratch_path(spark, "replay"))
    log_folder, song_folder = (
        Folder(spark, replay_folder.path(source)).create()
        for source in ("logs", "songs")
    )
    replay_folder.publish_text(
        "paths.json",
        json.dumps({"jsonpaths": [f"$['{key}']" for key in LOG_SOURCE.keys.values()]}),
    )
    options = LoadOptions(
        log_source=log_source_from_jsonpaths(spark, replay_folder.path("paths.json"))
    )
    landing_zone = Landing(spark, log_folder.uri, song_folder.uri)

    add_files(songs, song_folder)
    for batch_index in range(num_batches):
        add_files(
            logs.filter(f"pmod(crc32(path), {num_batches}) = {batch_index}"), log_folder
        )
        follow(
            stream_name,
            landing_zone,
            warehouse,
            replay_folder.path("progress"),
            options=options,
        ).awaitTermination()


def replay_staged_batches(
    tables: Sequence[DataFrame],
    handler: BatchHandler,
    warehouse: Warehouse,
    combine: Callable[..., DataFrame] = lambda df: df,
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Stream staged tables in ``batch_no`` order, using ``combine`` to merge multiple streams into one.

    The ``batch_no`` range is split evenly into replay batches. A staged batch that spans a boundary is
    split by row hash, so even a single staged batch arrives in several replay batches.
    """
    spark = warehouse.spark
    batch_numbers = union_all(df.select("batch_no") for df in tables)
    min_batch_no, max_batch_no = batch_numbers.selectExpr(
        "coalesce(min(batch_no), 0)", "coalesce(max(batch_no), 0)"
    ).first()
    batch_no_span = max_batch_no - min_batch_no + 1
    batch_index_expr = f"((batch_no - {min_batch_no}L) * {num_batches} + pmod(hash(*), {num_batches})) div {batch_no_span}"

    def write_batch(batch_index: int, output_dir: str) -> None:
        # The range predicate is logically redundant, but pushing it down lets Parquet skip the other batches.
        lower_bound, upper_bound = (
            min_batch_no + batch_no_span * i // num_batches
            for i in (batch_index, batch_index + 1)
        )
        batch_filter = f"batch_no BETWEEN {lower_bound} AND {upper_bound} AND {batch_index_expr} = {batch_index}"
        for table_index, df in enumerate(tables):
            df.filter(batch_filter).write.parquet(f"{output_dir}/table-{table_index}")

    def open_stream(landing_uri: str) -> DataFrame:
        readers = [spark.readStream.schema(df.schema) for df in tables]
        return combine(
            *(
                reader.parquet(f"{landing_uri}/*/table-{table_index}")
                for table_index, reader in enumerate(readers)
            )
        )

    _replay_in_batches(write_batch, open_stream, handler, warehouse, num_batches)


def _replay_in_batches(
    write_batch: Callable[[int, str], None],
    open_stream: Callable[[str], DataFrame],
    handler: BatchHandler,
    warehouse: Warehouse,
    num_batches: int,
) -> None:
    """Write all batches concurrently outside the landing folder, then publish and process them one at a time."""
    replay_folder = Folder(warehouse.spark, new_scratch_path(warehouse.spark, "replay"))
    landing_folder = Folder(warehouse.spark, replay_folder.path("landing")).create()
    map_concurrently(
        warehouse.spark,
        lambda i: write_batch(i, replay_folder.path(f"pending-{i}")),
        range(num_batches),
    )
    for batch_index in range(num_batches):
        replay_folder.publish(f"pending-{batch_index}", f"landing/wave-{batch_index}")
        start(
            open_stream(landing_folder.uri),
            handler,
            warehouse,
            replay_folder.path("progress"),
        ).awaitTermination()
