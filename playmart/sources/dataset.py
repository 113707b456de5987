"""Read-only input datasets for the named jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from playmart.model import SONGPLAYS, STAR_TABLES, TableSpec
from playmart.runtime import map_concurrently
from playmart.sources.tables import Table
from playmart.sources.warehouse import ScratchWarehouse, Snapshot, Warehouse

# Archived raw data: one row per log line and one row per song document.
LOG_LINES = TableSpec(
    "log_lines", {"path": "string", "line_no": "bigint", "line": "string"}
)
SONG_FILES = TableSpec("song_files", {"path": "string", "body": "string"})


class Dataset:
    """Reader for archived raw records, staged batches and star schema tables.

    The folder holds one ``<name>.parquet`` per table, with star schema tables prefixed by ``dw_``.
    It may also be a warehouse, which has no raw records and whose staging data is treated as a single batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, folder)
        self._is_warehouse = self._warehouse.table(SONGPLAYS).exists

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        if not self._is_warehouse:
            return self._scan(
                f"dw_{spec.name}" if spec in STAR_TABLES else spec.name, spec.ddl
            )
        table = self._warehouse.table(spec)
        if not table.exists:
            raise FileNotFoundError(
                f"the warehouse {table.root.uri} has no table {spec.name}"
            )
        return table.read()

    def snapshot(self, specs: Iterable[TableSpec]) -> Snapshot:
        """Return the given tables as DataFrames keyed by table name."""
        return {spec.name: self.read(spec) for spec in specs}

    def deliveries(self, spec: TableSpec) -> DataFrame:
        """Read a staging table with ``batch_no``, the ingestion batch of each row."""
        if self._is_warehouse:
            return self.read(spec).selectExpr("*", "1 AS batch_no")
        return self._scan(spec.name, f"{spec.ddl}, batch_no int")

    def log_records(self) -> DataFrame:
        """Return the archived log lines as (path, line_no, record)."""
        return self.read(LOG_LINES).withColumnRenamed("line", "record")

    def song_records(self) -> DataFrame:
        """Return the archived song documents as (path, line_no, record)."""
        return self.read(SONG_FILES).selectExpr(
            "path", "1L AS line_no", "body AS record"
        )

    def working_copy(self, *specs: TableSpec, by_day: bool = True) -> ScratchWarehouse:
        """Copy the given tables into a new writable scratch warehouse in the shared folder.

        Partitioning a daily table by day requires a full shuffle. Jobs that append only once don't
        recoup that cost and should disable ``by_day``.
        """
        warehouse = Warehouse.scratch(self.spark)
        self.copy_into(warehouse, specs, by_day)
        return warehouse

    def copy_into(
        self, warehouse: Warehouse, specs: Iterable[TableSpec], by_day: bool = True
    ) -> None:
        """Copy each table into the warehouse atomically, skipping any that were previously loaded."""

        def copy_table(table: Table) -> None:
            df = self.read(table.spec)
            if by_day and table.spec.daily:
                table.append(table.in_order(df))
            else:
                table.replace_undivided(df)

        map_concurrently(
            self.spark,
            copy_table,
            [table for table in map(warehouse.table, specs) if not table.has_files],
        )

    def _scan(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            self._warehouse.root.path(f"{name}.parquet")
        )
