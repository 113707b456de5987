"""User journey reports: sessions, subscription history, the upgrade funnel and song transitions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.events import TIME_RULES, nullify_unmatched_id
from playmart.functions.instants import (
    HOUR_MS,
    hours_since_epoch,
    epoch_ms_to_timestamp,
    period_no,
    epoch_ms_to_date,
    week_start,
)
from playmart.model import PLAY_PAGE
from playmart.operators.constraints import passing, find_violations
from playmart.operators.joins import lookup
from playmart.operators.sequences import (
    compute_periods,
    count_concurrent_intervals,
    with_previous,
)
from playmart.runtime import materialize

logger = logging.getLogger(__name__)

# Different users can share a session id.
SESSION_KEY = ("user_id", "session_id")
# Logged song lengths above this limit are treated as invalid data.
MAX_PLAY_SECONDS = 86_400


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start and end time, event and play counts, entry and exit page, and longest pause.

    Sessions are pre-aggregated by hour to limit skew, so a very long session isn't processed by a single task.
    """
    distinct_events = events.selectExpr(
        "userid AS user_id", "sessionid AS session_id", "ts", "page"
    ).distinct()
    hour_window = Window.partitionBy(*SESSION_KEY, "hour").orderBy("ts")
    events_with_lag = distinct_events.withColumn(
        "hour", period_no("ts", HOUR_MS)
    ).withColumn("before", F.lag("ts").over(hour_window))
    # Break timestamp ties by page in ascending order, nulls last.
    hourly_stats = events_with_lag.groupBy(*SESSION_KEY, "hour").agg(
        F.expr("min(struct(ts, page IS NULL, page)) AS entry"),
        F.expr("min(struct(~ts, page IS NULL, page, ts)) AS exit"),
        F.count("*").alias("events"),
        F.expr(f"count_if(page = '{PLAY_PAGE}') AS plays"),
        F.expr("max(ts - before) AS pause"),
    )
    hourly_with_lag = hourly_stats.withColumn(
        "before",
        F.lag("exit.ts").over(Window.partitionBy(*SESSION_KEY).orderBy("hour")),
    )
    return hourly_with_lag.groupBy(*SESSION_KEY).agg(
        epoch_ms_to_timestamp("min(entry).ts").alias("started"),
        epoch_ms_to_timestamp("min(exit).ts").alias("ended"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        F.expr("min(entry).page AS entry_page"),
        F.expr("min(exit).page AS exit_page"),
        F.expr(
            "max(greatest(pause, try_subtract(entry.ts, before), 0)) AS longest_pause_ms"
        ),
    )


def compute_level_periods(plays: DataFrame) -> DataFrame:
    """Return each listener's free and paid periods. Paid takes precedence when both occur at the same timestamp."""
    valid_plays = plays.filter("level IN ('free', 'paid')")
    levels_by_ts = valid_plays.groupBy(F.col("userid").alias("user_id"), "ts").agg(
        F.expr("bool_or(level = 'paid') AS paid")
    )
    return compute_periods(
        levels_by_ts, ["user_id"], "ts", period_no("ts", HOUR_MS), "paid"
    ).select(
        "user_id",
        "period_no",
        F.expr("if(paid, 'paid', 'free') AS level"),
        epoch_ms_to_timestamp("start").alias("valid_from"),
        epoch_ms_to_timestamp("next_start").alias("valid_to"),
        F.col("size").alias("instants"),
    )


def build_subscription_funnel(events: DataFrame) -> DataFrame:
    """Count listeners at each ordered funnel step (first free play, upgrade page, subscription) by entry week."""
    free_plays = events.filter(f"page = '{PLAY_PAGE}' AND level = 'free'")
    first_free_plays = materialize(
        free_plays.groupBy("userid").agg(F.min("ts").alias("entered"))
    )

    def find_first_visit_after(
        previous_step_users: DataFrame, previous_step: str, page: str, step: str
    ) -> DataFrame:
        visits = lookup(
            events.filter(f"page = '{page}'").select("userid", "ts"),
            previous_step_users,
            ["userid"],
            "inner",
        )
        return (
            visits.filter(f"ts > {previous_step}")
            .groupBy("userid")
            .agg(F.expr(f"min(ts) AS {step}"))
        )

    upgrade_visits = find_first_visit_after(
        first_free_plays, "entered", "Upgrade", "looked"
    )
    subscriptions = find_first_visit_after(
        upgrade_visits, "looked", "SubmitUpgrade", "subscribed"
    )
    user_steps = first_free_plays.join(upgrade_visits, "userid", "left").join(
        subscriptions, "userid", "left"
    )
    by_week = user_steps.withColumn("entry_date", epoch_ms_to_date("entered")).groupBy(
        week_start("entry_date").alias("entry_week")
    )
    return by_week.agg(
        F.count("*").alias("entered"),
        F.count("looked").alias("looked"),
        F.count("subscribed").alias("subscribed"),
        F.expr(f"avg(double(subscribed) - entered) / {HOUR_MS} AS mean_hours"),
    )


def get_consecutive_plays(songplays: DataFrame, column: str) -> DataFrame:
    """Return the song or artist id in ``column`` per session and timestamp, with the preceding id in ``previous``.

    Rows with the same session and timestamp are deduplicated, keeping the smallest id. Unmatched plays have a null id.
    """
    plays = songplays.groupBy(*SESSION_KEY, "start_time").agg(
        F.expr(f"min({nullify_unmatched_id(column)}) AS {column}")
    )
    return with_previous(
        plays, SESSION_KEY, "start_time", hours_since_epoch("start_time"), column
    )


def compute_song_transitions(songplays: DataFrame) -> DataFrame:
    """Compute the count, distinct listeners and probability of each song-to-song transition within sessions."""
    transitions = get_consecutive_plays(songplays, "song_id").filter(
        "previous IS NOT NULL AND song_id IS NOT NULL"
    )
    pairs = transitions.groupBy(
        F.col("previous").alias("from_song_id"), F.col("song_id").alias("to_song_id")
    )
    pairs = materialize(
        pairs.agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    totals = pairs.groupBy("from_song_id").agg(F.sum("transitions").alias("total"))
    return lookup(pairs, totals, ["from_song_id"]).selectExpr(
        *pairs.columns, "transitions / total AS probability"
    )


def compute_daily_peak_concurrency(plays: DataFrame) -> DataFrame:
    """Return each day's plays started, peak concurrency at any play start, and when the peak was first reached.

    Plays outside the supported timestamp range have no date. They are excluded and their count is logged as a warning.
    """
    if out_of_range_count := find_violations(plays, TIME_RULES).count():
        logger.warning(
            "%d plays lie beyond the range of timestamps and are left out of the daily peaks",
            out_of_range_count,
        )
    valid_plays = passing(plays, TIME_RULES).filter(
        f"length > 0 AND length <= {MAX_PLAY_SECONDS}"
    )
    deduplicated_plays = valid_plays.groupBy("userid", "ts").agg(
        F.max("length").alias("length")
    )
    intervals = deduplicated_plays.selectExpr(
        "ts AS first_ms", "ts + ceil(length) * 1000 - 1 AS last_ms"
    )
    concurrency = count_concurrent_intervals(intervals, HOUR_MS).withColumn(
        "play_date", epoch_ms_to_date("at_ms")
    )
    daily_peaks = concurrency.groupBy("play_date").agg(
        F.sum("started").alias("plays_started"),
        F.expr("min(struct(-running, at_ms, running)) AS top"),
    )
    return daily_peaks.withColumns(
        {"peak": F.col("top.running"), "peak_time": epoch_ms_to_timestamp("top.at_ms")}
    ).drop("top")
