"""Upsert the users dimension: insert new users and update existing ones to their latest subscription level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import USER_RULES
from playmart.model import LATEST_PLAYS, USERS
from playmart.operators.constraints import passing
from playmart.operators.merge import classify_changes, upsert
from playmart.operators.ranking import max_row_per_key
from playmart.sources.tables import Draft
from playmart.sources.warehouse import Warehouse

# The level is updated only if these match the stored row, confirming that the id still belongs to the same person.
USER_ATTRIBUTES = ("first_name", "last_name", "gender")
# The latest play is the maximum by these columns; those after ts are only tie-breakers.
RECENCY_ORDER = ("ts", "level", *USER_ATTRIBUTES)


def latest_plays(events: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Return each user's latest valid event across ``events`` and a ``previous`` result of this function.

    A hash aggregate first reduces the events to one row per user version, which avoids sorting the full log.
    """
    valid_events = passing(events, USER_RULES).selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "ts",
    )
    versions = valid_events.groupBy(*USERS.columns).agg(F.max("ts").alias("ts"))
    return max_row_per_key(
        versions if previous is None else versions.unionByName(previous),
        USERS.key,
        RECENCY_ORDER,
    )


def draft_users(warehouse: Warehouse, events: DataFrame) -> Draft:
    """Update the ``latest_plays`` table with the events, and upsert it into a draft of the users table.

    The upsert uses all latest plays, not only those in this delivery, so if a load fails between
    the two commits, any later load applies the missed changes.
    """
    latest_plays_table = warehouse.table(LATEST_PLAYS)
    users_table = warehouse.table(USERS)
    latest = latest_plays_table.replace(latest_plays(events, latest_plays_table.read()))
    merged = upsert(latest, users_table.read(), USERS.key, USER_ATTRIBUTES, ["level"])
    return users_table.draft(merged.orderBy(*USERS.key), replaces=True)


def preview_changes(events: DataFrame, users: DataFrame) -> DataFrame:
    """Preview the upsert outcome for each user in ``events``: insert, same, update or blocked."""
    changes = classify_changes(
        latest_plays(events), users, USERS.key, USER_ATTRIBUTES, ["level"]
    )
    return changes.filter("incoming IS NOT NULL").selectExpr(
        "user_id", "outcome", "stored.level AS old_level", "incoming.level AS new_level"
    )


def find_level_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids of users who appear in both versions of the table with different levels."""
    joined = after.join(before.selectExpr("user_id", "level AS old_level"), "user_id")
    return joined.filter("NOT level <=> old_level").select("user_id")
