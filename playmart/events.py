"""Definitions of events, plays and duplicate plays, shared by loads, audits, reports and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import MAX_EPOCH_MS
from playmart.model import (
    DEFAULT_TEXT_BYTES,
    EVENT_KEYS,
    PLAY_PAGE,
    SONGPLAYS,
    TEXT_BYTES,
    TIME,
    UNMATCHED,
    USERS,
    TableSpec,
)
from playmart.operators.constraints import (
    Rule,
    drop_null_keys,
    max_bytes,
    not_null,
    in_range,
)

# The only log columns that describe the song played.
TRACK_COLUMNS = ("song", "artist", "length")
# Deduplication key: log rows that match on these columns are the same play, even across different sessions.
PLAY_DEDUP_COLUMNS = ("ts", "userid", "level", "location", "useragent", *TRACK_COLUMNS)

# Constraints a staged event must satisfy to be loaded into a star-schema table.
USER_RULES = max_bytes(TEXT_BYTES)
REQUIRED_PLAY_COLUMNS = ("level", "location", "useragent")
TIME_RULES = [*not_null("ts"), *in_range("ts", -MAX_EPOCH_MS, MAX_EPOCH_MS)]
PLAY_RULES = [
    *not_null(*REQUIRED_PLAY_COLUMNS),
    *max_bytes({"level": TEXT_BYTES["level"]}),
    *TIME_RULES,
]
RULES_BY_TARGET = {
    USERS.name: USER_RULES,
    SONGPLAYS.name: PLAY_RULES,
    TIME.name: TIME_RULES,
}
# A staged song needs non-null join keys to be matched to plays.
CATALOGUE_RULES = not_null("title", "artist_name", "duration")


def build_length_rules(spec: TableSpec) -> list[Rule]:
    """Build rules that enforce the declared maximum byte length of each string column in a table."""
    string_columns = [
        column for column, data_type in spec.types.items() if data_type == "string"
    ]
    return max_bytes(
        {
            column: TEXT_BYTES.get(column, DEFAULT_TEXT_BYTES)
            for column in string_columns
        }
    )


def filter_user_events(logs: DataFrame, page: str | None = None) -> DataFrame:
    """Return staged rows with a non-null user, session and timestamp, optionally filtered to one page."""
    events = drop_null_keys(logs, EVENT_KEYS)
    return events if page is None else events.filter(F.col("page") == page)


def filter_play_events(logs: DataFrame) -> DataFrame:
    """Return song play events from logged-in users, including duplicates."""
    return filter_user_events(logs, PLAY_PAGE)


def distinct_plays(plays: DataFrame, *also: str) -> DataFrame:
    """Deduplicate plays, keeping the lowest session id and any ``also`` columns, which must match across duplicates."""
    return plays.groupBy(*PLAY_DEDUP_COLUMNS, *also).agg(
        F.min("sessionid").alias("sessionid")
    )


def nullify_unmatched_id(column: str) -> str:
    """Return SQL that replaces the unmatched sentinel with null in the fact table's song or artist id column."""
    return f"nullif({column}, '{UNMATCHED}')"


def filter_matched(df: DataFrame, column: str) -> DataFrame:
    """Return rows whose song or artist id in ``column`` is neither null nor the unmatched sentinel."""
    return df.filter(f"{column} <> '{UNMATCHED}'")
