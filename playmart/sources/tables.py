"""Parquet tables with atomic commits.

Spark's own append can expose partial results, and its overwrite deletes the old rows before the new ones
are durable. Every write therefore goes to a new folder, and a small numbered commit file then lists the
folders that make up the table::

    <warehouse>/<table>/<write id>/part-*.parquet
    <warehouse>/<table>/commit-00000007.json

A table partitioned by day or hash has a ``_part=<number>`` subfolder for each partition of a write, and its commits
list those. Readers prune partitions before opening any file, and an update rewrites only the affected partitions.

Readers use the latest commit. Nothing is ever deleted or overwritten: an interrupted write leaves an
unreferenced folder, and a DataFrame keeps reading the version that it was created from.
"""

from __future__ import annotations

import bisect
import dataclasses
import itertools
import json
import logging
import uuid
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.instants import DAY_MS, hours_since_epoch, period_no
from playmart.model import TableSpec
from playmart.operators.pruning import TimeRanges, clamp_day
from playmart.runtime import run_concurrently
from playmart.sources.folders import Folder

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Spark can skip Parquet row groups on numeric columns but not on timestamp_ntz. Tables whose time column
# has that type therefore store an extra column with the hours since the Unix epoch.
_HOUR_COLUMN = "_hour"
# Number of partitions in a hash-partitioned table.
NUM_HASH_PARTITIONS = 16
_PARTITION_COLUMN = "_part"
# SQL expression that extracts the write ID, and the partition if there is one, from a row's file path.
_SOURCE_FOLDER_EXPR = f"regexp_extract(_metadata.file_path, '.*/([0-9a-f]{{32}}(/{_PARTITION_COLUMN}=[-0-9]+)?)/', 1)"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after this one opened it."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``types`` is empty if the table doesn't exist at that version.

    ``notes`` lets writers record their progress atomically with the data. ``greatest_key`` is set only
    if the writer of this version supplied it. ``layout`` holds the remaining fields of the table spec.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    greatest_key: int | None = None
    layout: Mapping[str, Any] = field(default_factory=dict)


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the table's schema. The optimiser knows it is empty and eliminates joins with it."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in spec.types.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


class Table:
    """A snapshot of a table as of when it was opened, plus the commits made through this object."""

    def __init__(self, spark: SparkSession, root: Folder, spec: TableSpec):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.version = self._latest_version()
        self.head = self.commit_at(self.version)

    @property
    def exists(self) -> bool:
        return bool(self.head.types)

    @property
    def has_files(self) -> bool:
        return bool(self.head.folders)

    @property
    def writes(self) -> list[list[str]]:
        """The table's folders grouped by write ID, oldest first."""
        return [
            list(folders)
            for _, folders in itertools.groupby(self.head.folders, _parse_write_id)
        ]

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists:
            self.publish(Commit(self.spec.types))

    def drop(self) -> None:
        """Drop the table and its ``notes`` metadata, if it exists."""
        if self.exists:
            self.publish(Commit())

    def read(self, during: TimeRanges | None = None) -> DataFrame:
        """Read all committed rows, or at least those in the ``during`` ranges. A missing table reads as empty."""
        return self.scan(self.head.folders, during)

    def read_beside(self, keys_df: DataFrame) -> DataFrame:
        """Read at least the rows of a hash-partitioned table whose hash columns match a row of ``keys_df``."""
        if not self.has_files:
            return self.read()
        return self._read_parts(
            {
                partition_id
                for (partition_id,) in keys_df.select(self._part).distinct().collect()
            }
        )

    def read_last_day(self) -> DataFrame:
        """Read at least the rows of the latest day of a day-partitioned table."""
        return self._read_parts(
            sorted(set(map(_parse_partition_id, self.head.folders)) - {None})[-1:]
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the rows that were appended or rewritten after ``version``."""
        previous_folders = set(self.commit_at(version).folders)
        return self.scan(
            [folder for folder in self.head.folders if folder not in previous_folders]
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` atomically and return the rows as stored."""
        return self.draft(df).commit()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the rows as stored."""
        return self.draft(df, replaces=True).commit()

    def replace_undivided(self, df: DataFrame) -> DataFrame:
        """Like :meth:`replace`, but write the rows as is to one unpartitioned folder, which readers cannot prune."""
        return Draft(
            self, self._write(df, divided=False), replaced=self.head.folders
        ).commit()

    def rewrite(
        self, affected: Transform, change: Transform, during: TimeRanges | None = None
    ) -> None:
        """Update or delete rows atomically, rewriting only the folders that contain them (copy-on-write).

        ``affected`` filters the table, optionally pruned to the ``during`` ranges, down to the target rows.
        ``change`` receives all rows of the matching folders and returns their replacement.
        """
        if not self.has_files:
            return
        with_origin_df = self.read(during).selectExpr(
            "*", f"{_SOURCE_FOLDER_EXPR} AS _origin"
        )
        origins = {
            origin
            for (origin,) in affected(with_origin_df)
            .select("_origin")
            .distinct()
            .collect()
        }
        if folders := [
            folder for folder in self.head.folders if _origin(folder) in origins
        ]:
            Draft(
                self,
                self._write(self.in_order(change(self.scan(folders)))),
                replaced=folders,
            ).commit()

    def merge(self, folders: Sequence[str], reduce: Transform | None = None) -> None:
        """Compact ``folders`` into a single write. ``reduce`` may drop superseded rows."""
        df = reduce(self.scan(folders)) if reduce else self.scan(folders)
        Draft(
            self,
            self._write(self.in_order(df)),
            folders,
            greatest_key=self.head.greatest_key,
        ).commit()

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort by partition and key, so that each partition gets few files, with non-overlapping key ranges."""
        sort_columns = [*([self._part] if self._has_parts else []), *self.spec.key]
        return df.orderBy(*sort_columns) if sort_columns else df

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by table partition, without the extra pass of :meth:`in_order`. Large partitions are split."""
        return (
            df.withColumn(_PARTITION_COLUMN, self._part).hint(
                "rebalance", _PARTITION_COLUMN
            )
            if self._has_parts
            else df
        )

    def draft(self, df: DataFrame, replaces: bool = False) -> Draft:
        """Write ``df`` without committing it, so readers can't see it yet. Columns are resolved by name.

        Rows are not shuffled. Their order is preserved, except in day- or hash-partitioned tables, which sort by key.
        """
        return Draft(
            self, self._write(df), replaced=self.head.folders if replaces else ()
        )

    def new_folder(self) -> str:
        """Return a unique folder path for one write, relative to the warehouse root."""
        return f"{self.spec.name}/{uuid.uuid4().hex}"

    def scan(
        self, folders: Sequence[str], during: TimeRanges | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but only for ``folders``. Uses the schema that the table was created with."""
        stored_spec = dataclasses.replace(
            self.spec, types=self.head.types or self.spec.types
        )
        if during is not None and self.spec.daily:
            folders = [
                folder
                for folder in folders
                if (day := _parse_partition_id(folder)) is None or during.meet_day(day)
            ]
        if not folders:
            return create_empty_df(self.spark, stored_spec)
        df = self.spark.read.schema(
            f"{stored_spec.ddl}, {_HOUR_COLUMN} bigint"
        ).parquet(*map(self.root.path, folders))
        if during is not None:
            df = df.filter(
                during.hold_hour(_HOUR_COLUMN)
                if self._stores_hours
                else during.hold(self.spec.timed_by)
            )
        return df.selectExpr(*stored_spec.columns)

    def commit_at(self, version: int) -> Commit:
        """Return the commit for ``version``. Version 0 is the table before its first commit."""
        return (
            Commit(**json.loads(self.root.read_text(self._commit_file(version))))
            if version
            else Commit()
        )

    def publish(self, commit: Commit) -> None:
        """Publish ``commit`` as the next version, failing if another writer has already committed that version."""
        try:
            self.root.publish_text(
                self._commit_file(self.version + 1),
                json.dumps(dataclasses.asdict(commit)),
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.spec.name} has changed since version {self.version}"
            ) from exc
        self.version += 1
        self.head = commit
        logger.info("%s: committed version %d", self.spec.name, self.version)

    def _read_parts(self, partition_ids: Container[int]) -> DataFrame:
        return self.scan(
            [
                folder
                for folder in self.head.folders
                if (partition_id := _parse_partition_id(folder)) is None
                or partition_id in partition_ids
            ]
        )

    def _write(self, df: DataFrame, divided: bool = True) -> list[str]:
        folder = self.new_folder()
        path = self.root.path(folder)
        cast_exprs = [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in self.spec.types.items()
        ]
        output_df = df.selectExpr(*cast_exprs)
        if self._stores_hours:
            output_df = output_df.withColumn(
                _HOUR_COLUMN, hours_since_epoch(self.spec.timed_by)
            )
        if not (divided and self._has_parts):
            output_df.write.partitionBy(*self.spec.partition_by).parquet(
                path, compression=self.spec.compression
            )
            return [folder]
        partitioned_df = output_df.withColumn(
            _PARTITION_COLUMN, self._part
        ).sortWithinPartitions(_PARTITION_COLUMN, *self.spec.key)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            path, compression=self.spec.compression
        )
        return [
            f"{folder}/{name}"
            for name in self.root.subfolders(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    @property
    def _has_parts(self) -> bool:
        return self.spec.daily or bool(self.spec.hashed_by)

    @property
    def _part(self) -> Column:
        if self.spec.hashed_by:
            return F.expr(
                f"pmod(xxhash64({', '.join(self.spec.hashed_by)}), {NUM_HASH_PARTITIONS})"
            )
        time_column = self.spec.timed_by
        day = (
            F.expr(f"unix_date(date({time_column}))")
            if self._stores_hours
            else period_no(time_column, DAY_MS)
        )
        return clamp_day(day)

    @property
    def _stores_hours(self) -> bool:
        return self.spec.types.get(self.spec.timed_by) == "timestamp_ntz"

    def _commit_file(self, version: int) -> str:
        return f"{self.spec.name}/commit-{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing a long history."""

        def is_missing(version: int) -> bool:
            return not self.root.holds(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound), False, lo=upper_bound // 2, key=is_missing
        )


@dataclass(frozen=True)
class Draft:
    """An uncommitted write: the new data folders and the folders that they will replace."""

    table: Table
    folders: Sequence[str]
    replaced: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    greatest_key: int | None = None

    def read(self) -> DataFrame:
        """Read the rows written by this draft."""
        return self.table.scan(self.folders)

    def noting(self, name: str, value: Any) -> Draft:
        """Return a copy with a metadata entry, any JSON value, that is committed atomically with the rows."""
        return dataclasses.replace(self, notes={**self.notes, name: value})

    def commit(self) -> DataFrame:
        """Commit the rows atomically, creating the table if needed, and return them."""
        spec = self.table.spec
        head = self.table.head
        replaced_folders = set(self.replaced)
        retained_folders = [
            folder for folder in head.folders if folder not in replaced_folders
        ]
        if retained_folders and (spec.partition_by or head.types != spec.types):
            raise ValueError(
                f"{spec.name} is partitioned or stored with other columns; it can only be replaced"
            )
        layout = {
            name: value
            for name, value in vars(spec).items()
            if name not in ("name", "types")
        }
        notes = {**head.notes, **self.notes}
        self.table.publish(
            Commit(
                spec.types,
                [*retained_folders, *self.folders],
                notes,
                self.greatest_key,
                layout,
            )
        )
        return self.read()


def commit_in_order(
    spark: SparkSession, *steps: Callable[[], Draft]
) -> dict[str, DataFrame]:
    """Run independent write steps concurrently, then commit their drafts in the order given.

    Returns the written rows by table name. If a step fails, none of the drafts is committed.
    """
    return {
        draft.table.spec.name: draft.commit()
        for draft in run_concurrently(spark, *steps)
    }


def draft_split(
    df: DataFrame,
    reject_condition: str,
    valid_table: Table,
    rejected_table: Table,
    replaces: bool = False,
) -> tuple[Draft, Draft]:
    """Split ``df`` by the SQL ``reject_condition`` into drafts for two tables of one warehouse, in a single pass.

    ``df`` must have the columns of both tables, with their declared types. A draft has no folders
    if no row was routed to it.
    """
    folder = valid_table.new_folder()
    tagged_df = df.selectExpr(
        "*", f"if({reject_condition}, 'failing', 'passing') AS side"
    )
    tagged_df.write.partitionBy("side").parquet(valid_table.root.path(folder))

    def build_draft(table: Table, side: str) -> Draft:
        side_folder = f"{folder}/side={side}"
        return Draft(
            table,
            [side_folder] if table.root.holds(side_folder) else [],
            replaced=table.head.folders if replaces else (),
        )

    return build_draft(valid_table, "passing"), build_draft(rejected_table, "failing")


def _parse_write_id(folder: str) -> str:
    return folder.split("/")[1]


def _parse_partition_id(folder: str) -> int | None:
    _, separator, partition_id = folder.partition(f"/{_PARTITION_COLUMN}=")
    return int(partition_id) if separator else None


def _origin(folder: str) -> str:
    return (
        _parse_write_id(folder)
        if _parse_partition_id(folder) is None
        else folder.partition("/")[2]
    )
