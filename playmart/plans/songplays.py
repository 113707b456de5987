"""The fact table: one row per play, with its song and artist ids and a surrogate key."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import PLAY_RULES, distinct_plays
from playmart.functions.instants import timestamp_to_epoch_micros, epoch_ms_to_timestamp
from playmart.matching.catalogue import SongMatcher
from playmart.model import SONGPLAYS, UNMATCHED
from playmart.operators.constraints import passing
from playmart.operators.merge import filter_new_keys
from playmart.operators.pruning import TimeRanges
from playmart.operators.ranking import add_row_numbers_and_count, add_row_numbers
from playmart.runtime import run_concurrently
from playmart.sources.tables import Draft, Table
from playmart.sources.warehouse import Warehouse

# Maps log column names to fact table column names.
FACT_COLUMN_MAPPING = {
    "userid": "user_id",
    "sessionid": "session_id",
    "useragent": "user_agent",
}
# Ids increase with time; the other columns are tiebreakers that make the numbering deterministic.
NUMBERING_ORDER = (
    *SONGPLAYS.unique,
    "level",
    "song_id",
    "artist_id",
    "location",
    "user_agent",
)
# SQL expression that concatenates a play's row number and epoch milliseconds into an id. These ids overflow
# 64 bits before the millionth play.
CONCATENATED_ID = "CAST(concat(row_no, ts) AS decimal(38, 0)) AS songplay_id"


def with_fact_columns(events: DataFrame) -> DataFrame:
    """Rename staged event columns to match the fact table and add ``start_time``."""
    return events.withColumnsRenamed(FACT_COLUMN_MAPPING).withColumn(
        "start_time", epoch_ms_to_timestamp("ts")
    )


def draft_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    unmatched: str | None = UNMATCHED,
) -> Draft:
    """Prepare an uncommitted append of valid, deduplicated plays whose (time, user, session) key is new.

    Ids continue from the maximum stored id in time order, and the files are sorted by id. Existing plays
    are read only for the hours that contain late-arriving events.
    """
    fact_table = warehouse.table(SONGPLAYS)
    event_split, matcher, max_id = run_concurrently(
        warehouse.spark,
        lambda: _split_late_events(fact_table, events),
        lambda: SongMatcher(events, songs, artists),
        lambda: get_max_songplay_id(fact_table),
    )

    def build_plays(df: DataFrame) -> DataFrame:
        return with_fact_columns(
            matcher.distinct_with_ids(passing(df, PLAY_RULES), unmatched)
        )

    if event_split is None:
        return draft_plays_with_ids(fact_table, build_plays(events), max_id)
    on_time_events, late_events, existing_plays = event_split
    new_plays = build_plays(on_time_events).unionByName(
        filter_new_keys(build_plays(late_events), existing_plays, SONGPLAYS.unique)
    )
    return draft_plays_with_ids(fact_table, new_plays, max_id)


def draft_plays_with_ids(
    fact_table: Table, plays: DataFrame, max_id: int | None
) -> Draft:
    """Prepare an uncommitted append of ``plays``, assigning ids in time order after the stored maximum, ``max_id``."""
    sorted_plays = plays.select(*NUMBERING_ORDER).orderBy(*NUMBERING_ORDER)
    numbered_plays, row_count = add_row_numbers_and_count(
        sorted_plays, "songplay_id", after=max_id or 0
    )
    return dataclasses.replace(
        fact_table.draft(numbered_plays),
        greatest_key=(max_id or 0) + row_count if row_count else max_id,
    )


def get_max_songplay_id(fact_table: Table) -> int | None:
    """Return the maximum songplay_id. Loads record it in commit metadata; any other change forces a column scan."""
    if fact_table.head.greatest_key is not None or not fact_table.has_files:
        return fact_table.head.greatest_key
    return fact_table.read().selectExpr("max(songplay_id)").first()[0]


def with_concatenated_ids(plays: DataFrame) -> DataFrame:
    """Assign each play an id that concatenates its row number and epoch milliseconds.

    Plays before the Unix epoch cannot form a valid id and are dropped.
    """
    sort_columns = ("ts", "userid", "sessionid")
    numbered_plays = add_row_numbers(
        distinct_plays(plays.filter("ts >= 0"))
        .select(*sort_columns)
        .orderBy(*sort_columns),
        "row_no",
    )
    return with_fact_columns(numbered_plays).selectExpr(
        "row_no", CONCATENATED_ID, "start_time", "user_id", "session_id"
    )


def _split_late_events(
    fact_table: Table, events: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Return on-time events, late events and the stored plays overlapping the late ones, or None if the table is empty.

    Most events are newer than the latest stored play. Only late events need a shuffle to compare with stored plays.
    """
    watermark_micros = (
        fact_table.read_last_day()
        .select(F.max(timestamp_to_epoch_micros("start_time")))
        .first()[0]
        if fact_table.has_files
        else None
    )
    if watermark_micros is None:
        return None
    late_events = events.filter(f"ts <= {watermark_micros // 1000}")
    on_time_events = events.filter(f"ts > {watermark_micros // 1000}")
    return (
        on_time_events,
        late_events,
        fact_table.read(during=TimeRanges.of(late_events, "ts")),
    )
