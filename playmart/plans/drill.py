"""Fault injection for recovery drills: fail a load mid-write to verify that a restart completes it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import SONGPLAYS, TableSpec
from playmart.sources.tables import Draft, Table
from playmart.sources.warehouse import Warehouse


class SimulatedLoadFailure(RuntimeError):
    """Raised to interrupt a load during a recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails a load after writing half of its new plays."""

    def table(self, spec: TableSpec) -> Table:
        return (
            _FaultInjectingFactTable(self.spark, self.root, spec)
            if spec == SONGPLAYS
            else super().table(spec)
        )


class _FaultInjectingFactTable(Table):
    def draft(self, df: DataFrame, replaces: bool = False) -> Draft:
        midpoint_id = df.select(F.avg("songplay_id")).scalar()
        super().draft(df.filter(F.col("songplay_id") <= midpoint_id), replaces)
        raise SimulatedLoadFailure(f"stopped while writing {self.spec.name}")
