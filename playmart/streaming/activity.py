"""Micro-batch handlers that maintain activity metrics, accounting for duplicate and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import filter_play_events
from playmart.functions.instants import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_ms_to_timestamp,
    period_no,
)
from playmart.model import PLAY_PAGE, STAGING_LOGS, TableSpec
from playmart.operators.constraints import drop_null_keys
from playmart.operators.pruning import TimeRanges
from playmart.operators.ranking import top_n_per_group
from playmart.operators.sequences import merge_intervals
from playmart.sources.warehouse import Warehouse
from playmart.streaming.epochs import Epoch
from playmart.streaming.state import ChangeLog, SeenRowsStore

TREND_WINDOW_MS = DAY_MS
TREND_SLIDE_MS = 6 * HOUR_MS
# An inactivity gap longer than this ends a visit.
VISIT_GAP_MS = 30 * MINUTE_MS

COUNTED_PLAYS = STAGING_LOGS.combinations("counted_plays", "ts", "userid", "sessionid")
HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "plays": "bigint",
        "sessions": "bigint",
        "listeners": "bigint",
    },
    key=("hour_start",),
)

COUNTED_SONG_PLAYS = STAGING_LOGS.combinations(
    "counted_song_plays", "ts", "userid", "song", "artist"
)
# Counts are additive, so each micro-batch appends deltas, which are summed per key on read and during compaction.
WINDOW_PLAYS = TableSpec(
    "window_plays",
    {
        "window_start": "timestamp_ntz",
        "song": "string",
        "artist": "string",
        "plays": "bigint",
    },
    key=("window_start", "song", "artist"),
)

# Each event's contribution to its visit. A (user_id, ts) pair gets a second row if a play for it only arrives later.
COUNTED_INSTANTS = TableSpec(
    "counted_instants",
    {"user_id": "bigint", "ts": "bigint", "instants": "bigint", "plays": "bigint"},
    key=("ts", "user_id", "plays"),
    timed_by="ts",
    daily=True,
)
VISITS = TableSpec(
    "visits",
    {
        "user_id": "bigint",
        "first_ms": "bigint",
        "last_ms": "bigint",
        "instants": "bigint",
        "plays": "bigint",
    },
    key=("first_ms", "last_ms", "user_id"),
    hashed_by=("user_id",),
)


def count_hourly_plays(warehouse: Warehouse, logs: DataFrame, epoch: Epoch) -> None:
    """Update ``hourly_plays``. Distinct counts aren't additive, so every hour in the batch is recomputed."""
    plays_df = filter_play_events(logs)
    seen_store = SeenRowsStore(warehouse, COUNTED_PLAYS)
    affected_hours = TimeRanges.of(plays_df, "ts").in_whole(HOUR_MS)
    seen_store.first_seen(epoch, plays_df, affected_hours)

    by_session = seen_store.table.read(affected_hours).groupBy(
        period_no("ts", HOUR_MS).alias("hour"), "userid", "sessionid"
    )
    sessions_df = by_session.agg(F.count("*").alias("plays"))
    hourly_counts_df = sessions_df.groupBy("hour").agg(
        epoch_ms_to_timestamp(f"try_multiply(hour, {HOUR_MS})").alias("hour_start"),
        F.sum("plays").alias("plays"),
        F.count("*").alias("sessions"),
        F.count_distinct("userid").alias("listeners"),
    )
    ChangeLog(warehouse, HOURLY_PLAYS).apply(epoch, hourly_counts_df)


def hourly_plays(warehouse: Warehouse) -> DataFrame:
    """Return the current play, session and listener counts for each clock hour."""
    return ChangeLog(warehouse, HOURLY_PLAYS).read()


def count_window_plays(warehouse: Warehouse, logs: DataFrame, epoch: Epoch) -> None:
    """Update ``window_plays``, the play count of each song in each sliding window."""
    song_plays_df = drop_null_keys(filter_play_events(logs), ["song", "artist"])
    new_plays_df = SeenRowsStore(warehouse, COUNTED_SONG_PLAYS).first_seen(
        epoch, song_plays_df
    )

    # Pre-aggregate per slide interval and repartition by song before exploding into the overlapping windows.
    by_slide = new_plays_df.groupBy(
        period_no("ts", TREND_SLIDE_MS).alias("slide"), "song", "artist"
    )
    slide_counts_df = by_slide.agg(F.count("*").alias("plays")).repartition(
        "song", "artist"
    )
    exploded_df = slide_counts_df.selectExpr(
        "*", f"explode(sequence(0, {TREND_WINDOW_MS // TREND_SLIDE_MS - 1})) AS back"
    )
    deltas_df = _sum_window_plays(
        exploded_df.withColumn(
            "window_start",
            epoch_ms_to_timestamp(f"try_multiply(slide - back, {TREND_SLIDE_MS})"),
        )
    )

    counts_table = warehouse.table(WINDOW_PLAYS)
    epoch.commit_once(
        counts_table, lambda: counts_table.draft(deltas_df), reduce=_sum_window_plays
    )


def trending_songs(warehouse: Warehouse, size: int = 5) -> DataFrame:
    """Return the top ``size`` songs of each sliding window by current play count."""
    counts_df = _sum_window_plays(warehouse.read(WINDOW_PLAYS))
    top_songs_df = top_n_per_group(
        counts_df, ["window_start"], [F.desc("plays"), "song", "artist"], size
    )
    return top_songs_df.select("window_start", "place", "song", "artist", "plays")


def _sum_window_plays(window_plays: DataFrame) -> DataFrame:
    return window_plays.groupBy(*WINDOW_PLAYS.key).agg(F.sum("plays").alias("plays"))


def merge_visits(warehouse: Warehouse, logs: DataFrame, epoch: Epoch) -> None:
    """Sessionise events into ``visits``. A user's new event timestamp starts a visit, extends one or merges two."""
    events_df = drop_null_keys(logs, ["userid", "ts"]).withColumnRenamed(
        "userid", "user_id"
    )
    seen_store = SeenRowsStore(warehouse, COUNTED_INSTANTS)
    visits_changelog = ChangeLog(warehouse, VISITS)
    batch_ranges = TimeRanges.of(events_df, "ts")

    instants_df = events_df.groupBy("user_id", "ts").agg(
        F.expr(f"max(int(page <=> '{PLAY_PAGE}')) AS plays")
    )
    counted_df = (
        seen_store.possible_repeats(events_df, batch_ranges)
        .groupBy("user_id", "ts")
        .agg(F.sum("plays").alias("counted"))
    )
    uncounted_df = instants_df.join(counted_df, ["user_id", "ts"], "left").filter(
        "counted IS NULL OR plays > counted"
    )
    deltas_df = seen_store.enter(
        epoch,
        uncounted_df.selectExpr("*", "int(counted IS NULL) AS instants"),
        batch_ranges,
    )

    candidate_visits_df = visits_changelog.read_beside(deltas_df).filter(
        batch_ranges.widened(VISIT_GAP_MS).overlap("first_ms", "last_ms")
    )
    intervals_df = deltas_df.selectExpr(
        "user_id", "ts AS first_ms", "ts AS last_ms", "instants", "plays"
    ).union(candidate_visits_df)
    merged_df = merge_intervals(
        intervals_df, ["user_id"], VISIT_GAP_MS, ["instants", "plays"]
    )
    # The signs of an unchanged visit sum to zero, so it isn't rewritten.
    signed_df = merged_df.selectExpr("*", "1 AS sign").unionByName(
        candidate_visits_df.selectExpr("*", "-1 AS sign")
    )
    changes_df = (
        signed_df.groupBy(*VISITS.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    visits_changelog.apply(epoch, changes_df.selectExpr("*", "sign < 0 AS removed"))


def current_visits(warehouse: Warehouse) -> DataFrame:
    """Return the current state of every visit, including open ones."""
    start_time = epoch_ms_to_timestamp("first_ms").alias("started")
    end_time = epoch_ms_to_timestamp("last_ms").alias("ended")
    return (
        ChangeLog(warehouse, VISITS)
        .read()
        .select("user_id", start_time, end_time, "instants", "plays")
    )
