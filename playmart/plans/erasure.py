"""Erasure of personal data for listeners who have been inactive since a cutoff."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import SONGPLAYS, STAGING_LOGS, USERS
from playmart.operators.joins import lookup, union_all
from playmart.runtime import materialize, map_concurrently
from playmart.sources.tables import Table
from playmart.sources.warehouse import Warehouse

_USER_COLUMNS = ("user_id", "userid")
_COUNTED_TABLES = {"users": USERS, "plays": SONGPLAYS, "logs": STAGING_LOGS}


def erase_inactive_listeners(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Delete all rows for listeners with no play or staged event at or after ``cutoff`` (UTC).

    This covers every table with a user id, including load and streaming state, but not the raw text of corrupt
    records. The users table is processed last, so a failure leaves no orphaned plays and a rerun completes the
    erasure. Old table versions still contain the rows until the warehouse's unused folders are removed.

    Returns one row per listener with deleted and remaining row counts for the users, fact and staging tables.
    """
    cutoff_ms = -((datetime(1970, 1, 1) - cutoff) // timedelta(milliseconds=1))
    is_active = {
        "users": "false",
        "plays": f"start_time >= TIMESTAMP_NTZ '{cutoff}'",
        "logs": f"ts >= {cutoff_ms}",
    }
    activity_by_user = _get_listener_activity(warehouse, is_active).groupBy("user_id")
    row_counts = (
        F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in _COUNTED_TABLES
    )
    listeners = materialize(
        activity_by_user.agg(F.expr("count_if(active) = 0 AS erased"), *row_counts)
    )

    user_ids = listeners.filter("erased").select("user_id")
    pii_tables = {
        table.spec.name: table
        for table in warehouse.tables()
        if set(_USER_COLUMNS) & set(table.spec.types)
    }
    # Listeners are identified from the three counted tables, so delete from those last.
    other_names = pii_tables.keys() - {spec.name for spec in _COUNTED_TABLES.values()}
    for names in (other_names, {STAGING_LOGS.name, SONGPLAYS.name}, {USERS.name}):
        map_concurrently(
            warehouse.spark,
            lambda name: _delete_user_rows(pii_tables[name], user_ids),
            names & pii_tables.keys(),
        )

    remaining_counts = (
        _get_listener_activity(warehouse, is_active).groupBy("user_id").count()
    )
    deleted_counts = (
        f"if(erased, {kind}, 0) AS {kind}_deleted" for kind in _COUNTED_TABLES
    )
    report = listeners.join(remaining_counts, "user_id", "left")
    return report.selectExpr(
        "user_id", "erased", *deleted_counts, "coalesce(count, 0) AS rows_left"
    )


def _get_listener_activity(
    warehouse: Warehouse, is_active: dict[str, str]
) -> DataFrame:
    def read_activity(kind: str) -> DataFrame:
        table = warehouse.table(_COUNTED_TABLES[kind])
        return table.read().selectExpr(
            _get_user_column(table), f"'{kind}'", is_active[kind]
        )

    return union_all(
        read_activity(kind).toDF("user_id", "kind", "active")
        for kind in _COUNTED_TABLES
    ).filter("user_id IS NOT NULL")


def _delete_user_rows(table: Table, user_ids: DataFrame) -> None:
    user_col = _get_user_column(table)

    def exclude_users(df: DataFrame) -> DataFrame:
        # The many guest rows have a null id and would skew the join into one task, so they bypass it.
        retained = lookup(
            df.filter(f"{user_col} IS NOT NULL"),
            user_ids.toDF(user_col),
            [user_col],
            "left_anti",
        )
        return retained.union(df.filter(f"{user_col} IS NULL"))

    table.rewrite(
        lambda df: lookup(df, user_ids.toDF(user_col), [user_col], "left_semi"),
        exclude_users,
    )


def _get_user_column(table: Table) -> str:
    return next(column for column in _USER_COLUMNS if column in table.spec.types)
