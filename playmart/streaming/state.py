"""Streaming state persisted between micro-batches.

Events can arrive weeks late and none may be dropped, so no watermark could evict rows from Spark's state store,
which would grow to hold all history. State is kept in Parquet tables instead. A micro-batch reads only the
daily or hash partitions that it touches, and its joins split skewed keys like any batch job.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import TableSpec
from playmart.operators.joins import lookup
from playmart.operators.pruning import TimeRanges
from playmart.operators.ranking import first_per_key
from playmart.sources.warehouse import Warehouse
from playmart.streaming.epochs import Epoch

# Table metadata key for the high-water mark, an upper bound on the timestamps in a SeenRowsStore.
_HIGH_WATER_MARK_NOTE = "high_mark"


class SeenRowsStore:
    """Deduplication state for a stream. If its table has a time column (epoch milliseconds), lookups use it.

    With a time column, ``time_ranges`` must cover all rows of the micro-batch. Otherwise it is None.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.table = warehouse.table(spec)

    def first_seen(
        self, epoch: Epoch, df: DataFrame, time_ranges: TimeRanges | None = None
    ) -> DataFrame:
        """Insert and return the distinct rows that are not yet in the store.

        A single aggregation deduplicates both within and across batches, and partial aggregation collapses
        duplicates before the shuffle. ``time_ranges`` is computed from ``df`` if not provided.
        """
        columns = self.table.spec.columns
        time_column = self.table.spec.timed_by
        if time_column and time_ranges is None:
            time_ranges = TimeRanges.of(df, time_column)
        existing = self.possible_repeats(df, time_ranges).selectExpr(
            *columns, "true AS seen"
        )
        combined = df.selectExpr(*columns, "false AS seen").union(existing)
        return self.enter(
            epoch,
            combined.groupBy(*columns)
            .agg(F.bool_or("seen").alias("seen"))
            .filter("NOT seen"),
            time_ranges,
        )

    def possible_repeats(
        self, df: DataFrame, time_ranges: TimeRanges | None
    ) -> DataFrame:
        """Return the stored rows that ``df`` may duplicate: those sharing a timestamp with a late-arriving row.

        Most rows in a batch are newer than the high-water mark. The rest are few enough for Spark to
        broadcast, so the state table is filtered as it is scanned, without a shuffle.
        """
        time_column = self.table.spec.timed_by
        high_water_mark = self.table.head.notes.get(_HIGH_WATER_MARK_NOTE)
        if high_water_mark is None:
            return (
                self.table.read_beside(df)
                if self.table.spec.hashed_by
                else self.table.read(time_ranges)
            )
        late_timestamps = (
            df.filter(f"{time_column} <= {high_water_mark}")
            .select(time_column)
            .distinct()
        )
        return lookup(
            self.table.read(time_ranges), late_timestamps, [time_column], "left_semi"
        )

    def enter(
        self, epoch: Epoch, new_rows: DataFrame, time_ranges: TimeRanges | None
    ) -> DataFrame:
        """Append an epoch's rows idempotently and return them as stored."""
        upper_bounds = [
            self.table.head.notes.get(_HIGH_WATER_MARK_NOTE),
            *(end for _, end in (time_ranges.ranges if time_ranges else [])),
        ]
        high_water_mark = max(
            (bound for bound in upper_bounds if bound is not None), default=None
        )
        sorted_df = self.table.gathered(new_rows).sortWithinPartitions(
            *self.table.spec.key
        )
        return epoch.commit_once(
            self.table,
            lambda: self.table.draft(sorted_df).noting(
                _HIGH_WATER_MARK_NOTE, high_water_mark
            ),
        )


class ChangeLog:
    """A keyed merge-on-read table stored as a change log, so updates don't rewrite unchanged rows."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        types = {**spec.types, "version": "bigint", "removed": "boolean"}
        self.log = warehouse.table(
            dataclasses.replace(spec, name=f"{spec.name}_changes", types=types)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key. Filters on key columns are pushed down to the file scan."""
        return self._current(self.log.read())

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but only for keys whose hash partition columns match a row of ``df``."""
        lookup_keys = df.select(*self.spec.hashed_by).distinct()
        return self._current(
            lookup(
                self.log.read_beside(df), lookup_keys, self.spec.hashed_by, "left_semi"
            )
        )

    def apply(self, epoch: Epoch, changes: DataFrame) -> None:
        """Upsert an epoch's changes idempotently. A true value in the optional ``removed`` column deletes the key."""
        removed_expr = "removed" if "removed" in changes.columns else "false AS removed"
        versioned_df = changes.selectExpr(
            *self.spec.columns, f"{self.log.version + 1}L AS version", removed_expr
        )
        sorted_df = self.log.gathered(versioned_df).sortWithinPartitions(*self.spec.key)
        epoch.commit_once(
            self.log, lambda: self.log.draft(sorted_df), reduce=self._latest
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        return self._latest(changes).filter("NOT removed").select(*self.spec.columns)

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key. Within a version, an upsert takes precedence over a delete."""
        return first_per_key(changes, self.spec.key, [F.desc("version"), "removed"])
