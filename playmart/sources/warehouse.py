"""The warehouse, a folder of tables, and the setup jobs that create and reset it."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from playmart.model import DECLARED_TABLES, TableSpec
from playmart.runtime import get_shared_folder
from playmart.sources.folders import Folder, ManagedFolder
from playmart.sources.tables import Table

logger = logging.getLogger(__name__)

# Point-in-time DataFrames, keyed by table name.
Snapshot = Mapping[str, DataFrame]


class Warehouse:
    """The tables under one root folder. Each table supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    @staticmethod
    def scratch(spark: SparkSession) -> ScratchWarehouse:
        """Create an empty warehouse in the shared folder, where it is left for inspection."""
        return ScratchWarehouse(spark)

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version."""
        return Table(self.spark, self.root, spec)

    def tables(self) -> list[Table]:
        """Open every existing table with the spec recorded by its latest write."""
        latest_commits = {
            table.spec.name: table.head for table in self._all_tables() if table.exists
        }
        return [
            self.table(TableSpec(name, commit.types, **commit.layout))
            for name, commit in latest_commits.items()
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.table(spec).read()

    def snapshot(self, specs: Iterable[TableSpec]) -> Snapshot:
        """Return a snapshot of the given tables. Later commits don't change what these DataFrames read."""
        return {spec.name: self.read(spec) for spec in specs}

    def create(self) -> None:
        """Create any of the seven declared tables that are missing; leave existing tables unchanged."""
        for spec in DECLARED_TABLES:
            self.table(spec).create()

    def reset(self) -> None:
        """Drop every table, including all load and stream state, and recreate the declared tables empty."""
        for table in self._all_tables():
            table.drop()
        self.create()

    def register_views(self) -> None:
        """Register the current version of each table as a temp view of the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.spec.name)

    def unused_folders(self, kept_versions: int = 2) -> list[str]:
        """Return the URIs of data folders not referenced by the last ``kept_versions`` versions of any table.

        Overwrites, dropped tables and interrupted writes leave such folders. They are listed but not deleted:
        the operator must check that no reader or writer is still using them.
        """
        tables = self._all_tables()
        referenced_folders = {
            folder
            for table in tables
            for version in range(max(table.version - kept_versions, 0), table.version)
            for folder in table.commit_at(version + 1).folders
        }
        # A write that was partitioned, or split between two tables, may have only some subfolders referenced.
        referenced_parents = {
            folder.rpartition("/")[0] for folder in referenced_folders
        }
        writes = [
            f"{table.spec.name}/{name}"
            for table in tables
            for name in self.root.subfolders(table.spec.name)
        ]
        unused_uris = []
        for write in writes:
            folders = (
                [f"{write}/{name}" for name in self.root.subfolders(write)]
                if write in referenced_parents
                else [write]
            )
            unused_uris += [
                self.root.path(folder)
                for folder in folders
                if folder not in referenced_folders
            ]
        return unused_uris

    def _all_tables(self) -> list[Table]:
        """Open every table with a commit, including dropped ones. The specs have no schema, so don't write rows to them."""
        tables = [self.table(TableSpec(name, {})) for name in self.root.subfolders()]
        return [table for table in tables if table.version]


class ScratchWarehouse(Warehouse):
    """A warehouse that creates and owns its root folder, and can therefore safely delete from it."""

    def __init__(self, spark: SparkSession):
        self._own = ManagedFolder(
            spark, f"{get_shared_folder(spark)}/playmart", "warehouse"
        )
        super().__init__(spark, self._own.uri)
        logger.info("working in %s", self.root.uri)

    def remove_old_versions(self) -> None:
        """Remove every data folder that is not referenced by the current version of any table."""
        for uri in self.unused_folders(kept_versions=1):
            self._own.remove(uri.removeprefix(f"{self.root.uri}/"))
