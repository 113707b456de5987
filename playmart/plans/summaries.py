"""Row count summaries of a load or reset, computed from the table snapshots before and after it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import SONGPLAYS, UNMATCHED, USERS
from playmart.operators.joins import union_all
from playmart.plans.users import find_level_changes
from playmart.sources.warehouse import Snapshot


def summarise_load(
    before: Snapshot, after: Snapshot, added_plays: DataFrame
) -> DataFrame:
    """Return one row per table with rows_before, rows_after, rows_updated and new_unmatched."""
    metrics = {
        "rows_before": before,
        "rows_after": after,
        "rows_updated": {
            USERS.name: find_level_changes(before[USERS.name], after[USERS.name])
        },
        "new_unmatched": {
            SONGPLAYS.name: added_plays.filter(
                f"song_id IS NULL OR song_id = '{UNMATCHED}'"
            )
        },
    }
    return count_rows_by_table(metrics)


def summarise_reset(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return one row per column of each table after the reset, with the table's rows_before and rows_after."""
    counts = count_rows_by_table({"rows_before": before, "rows_after": after})
    values_sql = ", ".join(
        f"('{table_name}', '{column}', {column_no}, '{dtype}')"
        for table_name, df in after.items()
        for column_no, (column, dtype) in enumerate(df.dtypes, start=1)
    )
    columns = counts.sparkSession.sql(
        f"VALUES {values_sql} AS listed(table_name, column_name, column_no, data_type)"
    )
    return columns.join(counts, "table_name")


def count_rows_by_table(metrics: Mapping[str, Snapshot]) -> DataFrame:
    """Count the rows of each DataFrame in ``metrics``, returning one row per table and one column per metric."""
    tagged = union_all(
        df.selectExpr(f"'{table_name}' AS table_name", f"'{metric}' AS measure")
        for metric, tables in metrics.items()
        for table_name, df in tables.items()
    )
    values_sql = ", ".join(
        f"('{table_name}', NULL)"
        for tables in metrics.values()
        for table_name in tables
    )
    with_empty_tables = tagged.union(tagged.sparkSession.sql(f"VALUES {values_sql}"))
    count_exprs = [
        F.expr(f"count_if(measure = '{metric}') AS {metric}") for metric in metrics
    ]
    return with_empty_tables.groupBy("table_name").agg(*count_exprs)
