"""Audience activity and retention reports. Each fact table row counts as one play, and all counts are exact."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.events import nullify_unmatched_id, filter_matched
from playmart.functions.instants import format_year_month, week_start
from playmart.operators.joins import lookup


def summarise_listening_hours(songplays: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Count plays, paid plays, listeners and sessions by the time dimension's weekday and hour (-1 if unknown)."""
    plays_with_time = lookup(songplays, time_dim, ["start_time"]).fillna(
        -1, ["weekday", "hour"]
    )
    sessions = plays_with_time.groupBy("weekday", "hour", "user_id", "session_id").agg(
        F.count("*").alias("plays"), F.expr("count_if(level = 'paid') AS paid_plays")
    )
    return sessions.groupBy("weekday", "hour").agg(
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count("*").alias("sessions"),
    )


def build_audience_cube(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays, listeners and songs for every grouping set of month, level and gender.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for level and 1 for gender.
    A cube with two distinct counts would expand each play into 24 rows. Instead, plays are pre-aggregated
    by listener and by song at the finest grain, and only those rows are expanded into the subtotals.
    """
    dimensions = ["play_month", "level", "gender"]
    plays = lookup(
        songplays, users.select("user_id", "gender"), ["user_id"]
    ).withColumns(
        {
            "play_month": F.expr("trunc(date(start_time), 'month')"),
            "song_id": F.expr(nullify_unmatched_id("song_id")),
        }
    )
    id_columns = ["user_id", "song_id"]
    preaggregated = plays.groupingSets(
        [[*dimensions, id_column] for id_column in id_columns], *dimensions, *id_columns
    )
    preaggregated = preaggregated.agg(
        F.expr("if(grouping(user_id) = 0, count(*), 0) AS plays")
    )

    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in itertools.combinations(dimensions, size)
    ]
    cube_rows = preaggregated.groupingSets(
        [[*subset, *id_columns] for subset in subsets], *id_columns, *dimensions
    )
    cube_rows = cube_rows.agg(
        F.sum("plays").alias("plays"), F.expr("int(grouping_id()) AS rolled_up")
    )
    totals = cube_rows.groupBy(*dimensions, "rolled_up").agg(
        F.sum("plays").alias("plays"),
        F.count("user_id").alias("listeners"),
        F.count("song_id").alias("songs"),
    )
    return totals.withColumn("play_month", format_year_month("play_month"))


def build_listener_profiles(
    users: DataFrame, songplays: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return each stored user's plays, sessions, active days, first and last play, listening time and top artist."""
    session_days = songplays.groupBy(
        "user_id", "session_id", F.expr("date(start_time) AS day")
    ).agg(
        F.count("*").alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    activity = session_days.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("day").alias("active_days"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
    )

    def count_user_plays_by(column: str) -> DataFrame:
        return (
            filter_matched(songplays, column)
            .groupBy("user_id", column)
            .agg(F.count("*").alias("plays"))
        )

    durations = songs.groupBy("song_id").agg(F.min("duration").alias("duration"))
    plays_with_duration = lookup(
        count_user_plays_by("song_id"), durations, ["song_id"], "inner"
    )
    listening_time = plays_with_duration.groupBy("user_id").agg(
        F.expr("sum(plays * duration) AS song_seconds")
    )
    top_artist_expr = F.expr(
        "min(struct(-plays, artist_id)).artist_id AS top_artist_id"
    )
    top_artists = (
        count_user_plays_by("artist_id").groupBy("user_id").agg(top_artist_expr)
    )

    profiles = users.select("user_id")
    for metrics in (activity, listening_time, top_artists):
        profiles = profiles.join(metrics, "user_id", "left")
    return profiles.fillna(0, ["plays", "sessions", "active_days", "song_seconds"])


def count_rolling_listeners(
    songplays: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new listeners and active listeners per trailing window, for every date from the first play to the last.

    Each active day is forward-filled until the user's next one, so a user is counted once per date without a
    distinct count over the window. A user's window partition has at most one row per date.
    """
    active_days = songplays.selectExpr("user_id", "date(start_time) AS day").distinct()
    user_window = "OVER (PARTITION BY user_id ORDER BY day)"
    intervals = active_days.selectExpr(
        "day",
        f"least(datediff(lead(day) {user_window}, day), {max(windows)}) AS stands_for",
        f"lag(day) {user_window} IS NULL AS is_new",
    )
    interval_counts = intervals.groupBy("day", "stands_for").agg(
        F.count("*").alias("users"), F.count_if("is_new").alias("new")
    )
    forward_filled = interval_counts.selectExpr(
        "day", "users", "new", "explode(sequence(0, stands_for - 1)) AS age"
    )
    counts = forward_filled.groupBy(F.expr("day + age AS play_date")).agg(
        *(
            F.expr(f"sum(users) FILTER (WHERE age < {window}) AS users_{window}d")
            for window in windows
        ),
        F.expr("sum(new) FILTER (WHERE age = 0) AS new_users"),
    )
    date_spine = active_days.selectExpr(
        "explode(sequence(unix_date(min(day)), unix_date(max(day)))) AS day_no"
    )
    return (
        date_spine.selectExpr("date_from_unix_date(day_no) AS play_date")
        .join(counts, "play_date", "left")
        .fillna(0)
    )


def compute_weekly_retention(songplays: DataFrame) -> DataFrame:
    """Compute weekly retention by cohort (week of first play), through the last week in the data."""
    user_weeks = songplays.select(
        "user_id", week_start("start_time").alias("week")
    ).distinct()
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    counts = with_cohort.groupBy("cohort_week", "week").agg(F.count("*").alias("users"))
    # Each cohort's map is bounded: it has at most one entry per calendar week.
    cohorts = counts.groupBy("cohort_week").agg(
        F.expr("map_from_entries(collect_list(struct(week, users))) AS users")
    )
    cohorts = cohorts.withColumn("last_week", user_weeks.select(F.max("week")).scalar())
    cohort_weeks = cohorts.selectExpr(
        "*",
        "explode(sequence(0, int(datediff(last_week, cohort_week) div 7))) AS weeks_later",
    )
    return cohort_weeks.selectExpr(
        "cohort_week",
        "weeks_later",
        "users[cohort_week] AS cohort_size",
        "coalesce(users[cohort_week + 7 * weeks_later], 0) AS active_users",
        "active_users / cohort_size AS retention",
    )
