"""Exactly-once micro-batch commits to each table, across any number of stream restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.model import TableSpec
from playmart.runtime import dropping_intermediates
from playmart.sources.folders import Folder
from playmart.sources.tables import Draft, Table, Transform
from playmart.sources.warehouse import Warehouse

# Compaction fan-in. Each micro-batch adds a write to a table; this many are compacted into one, at every tier.
MERGED_FOLDERS = 16
# Spark stores this ID in the checkpoint, so it identifies a stream across restarts, however the path is spelt.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
# Name of the checkpoint file, and of the commit metadata key, holding the token that binds a checkpoint to a warehouse.
_BOND = "bond"


class ProgressMismatch(RuntimeError):
    """A checkpoint is inconsistent with what its stream has committed to the warehouse."""


@dataclass(frozen=True)
class Epoch:
    """One micro-batch of a stream. On restart, Spark replays the last one with the same rows and batch ID."""

    stream: str
    number: int

    def commit_once(
        self,
        table: Table,
        write_draft: Callable[[], Draft],
        reduce: Transform | None = None,
    ) -> DataFrame:
        """Commit ``write_draft()`` unless this epoch has already committed to the table; return its rows either way.

        The epoch number is recorded in the same commit as its rows. The table's newest writes are
        periodically compacted afterwards, at which point ``reduce`` may drop superseded rows.
        """
        last_batch = table.head.notes.get(self.stream)
        if last_batch and last_batch["epoch"] > self.number:
            raise ProgressMismatch(
                f"{table.spec.name} is ahead of the progress saved by stream {self.stream}"
            )
        if last_batch and last_batch["epoch"] == self.number:
            return table.scan(last_batch["folders"])
        draft = write_draft()
        committed_df = draft.noting(
            self.stream, {"epoch": self.number, "folders": list(draft.folders)}
        ).commit()
        self._merge_newest_writes(table, reduce)
        return committed_df

    def _merge_newest_writes(self, table: Table, reduce: Transform | None) -> None:
        """Run tiered compaction, keeping the write count and write amplification logarithmic in the number of epochs."""
        num_epochs, writes_to_compact = self.number + 1, 1
        while num_epochs % MERGED_FOLDERS == 0:
            num_epochs, writes_to_compact = (
                num_epochs // MERGED_FOLDERS,
                writes_to_compact + MERGED_FOLDERS - 1,
            )

        # A table with fewer writes has been compacted in the meantime, and shouldn't be fully rewritten again.
        if 1 < writes_to_compact <= len(table.writes):
            table.merge(
                [
                    folder
                    for write in table.writes[-writes_to_compact:]
                    for folder in write
                ],
                reduce,
            )


# Applies the rows of one micro-batch to a warehouse.
BatchHandler = Callable[[Warehouse, DataFrame, Epoch], None]


def start(
    stream: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    progress: str,
    every: str | None = None,
    name: str = "replay",
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, resuming from the checkpoint location ``progress``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as ``"5 minutes"``.

    The first start binds the checkpoint to the stream called ``name`` in the warehouse. A different checkpoint would
    reprocess every file, and reusing one after a warehouse reset would skip them all, so both are rejected.
    """
    checkpoint = Folder(warehouse.spark, progress)
    _ensure_checkpoint_token(warehouse, checkpoint, name)

    @dropping_intermediates()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _ensure_checkpoint_token(warehouse, checkpoint, name)
        query_id = warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        handler(warehouse, batch_df, Epoch(query_id or progress, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", progress)
        .trigger(**trigger)
        .start()
    )


def start_periodic_query(
    start_query: Callable[[], StreamingQuery],
    warehouse: Warehouse,
    progress: str,
    every: str,
    name: str,
) -> StreamingQuery:
    """Run ``start_query()`` to completion at every interval, for a stream that must prepare its input before each run."""
    checkpoint = Folder(warehouse.spark, progress)
    _ensure_checkpoint_token(warehouse, checkpoint, name)

    def run_query(_batch_df: DataFrame, _batch_id: int) -> None:
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    rate_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = rate_df.writeStream.foreachBatch(run_query).option(
        "checkpointLocation", checkpoint.path("clock")
    )
    return writer.trigger(processingTime=every).start()


def _ensure_checkpoint_token(warehouse: Warehouse, progress: Folder, name: str) -> None:
    """Raise unless the checkpoint and warehouse hold the same token. Initialise it if the stream is new to both."""
    marker_table = warehouse.table(
        TableSpec(f"stream_{name.replace('-', '_')}", {"stream": "string"})
    )
    # Spark writes its metadata file when a query first starts.
    if not marker_table.exists and not progress.holds("metadata"):
        if not progress.holds(_BOND):
            progress.publish_text(_BOND, uuid.uuid4().hex)
        Draft(marker_table, []).noting(_BOND, progress.read_text(_BOND)).commit()
    if not progress.holds(_BOND) or progress.read_text(
        _BOND
    ) != marker_table.head.notes.get(_BOND):
        raise ProgressMismatch(
            f"{progress.uri} is not the progress of the stream {name} in {warehouse.root.uri}"
        )
