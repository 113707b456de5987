"""Audits of staged deliveries: row reconciliation, duplicates, late arrivals, sequence gaps and ignored changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.events import (
    PLAY_DEDUP_COLUMNS,
    PLAY_RULES,
    distinct_plays,
    filter_play_events,
    filter_user_events,
)
from playmart.functions.instants import (
    DAY_MS,
    hours_since_epoch,
    epoch_ms_to_timestamp,
    period_no,
    epoch_ms_to_date,
)
from playmart.model import EVENT_KEYS, PLAY_PAGE, SONGPLAYS, TableSpec
from playmart.operators.constraints import breaks_any, not_null, passing
from playmart.operators.joins import null_safe_join, lookup
from playmart.operators.merge import filter_new_rows
from playmart.operators.pruning import TimeRanges
from playmart.plans.songplays import with_fact_columns
from playmart.runtime import materialize


def reconcile(logs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Count the staged rows per event date, in total and by the outcome they would have in a fact load.

    The outcomes, in the order a load evaluates them, are null_key, other_page, quarantined, duplicates,
    already_stored and new_plays.
    """
    counts = null_safe_join(
        _count_row_outcomes(logs),
        _count_play_outcomes(logs, songplays),
        ["event_date"],
        "left",
    ).fillna(0)
    return counts.selectExpr(
        "event_date",
        "staged",
        "null_key",
        "other_page",
        "quarantined",
        "loadable - already_stored - new_plays AS duplicates",
        "already_stored",
        "new_plays",
    )


def _count_row_outcomes(logs: DataFrame) -> DataFrame:
    """Count the outcomes of the row-level checks per event date."""
    outcome_sql = f"""
        CASE
            WHEN {breaks_any(not_null(*EVENT_KEYS))} THEN 'null_key'
            WHEN NOT page <=> '{PLAY_PAGE}' THEN 'other_page'
            WHEN {breaks_any(PLAY_RULES)} THEN 'quarantined'
            ELSE 'loadable'
        END AS fate"""
    outcomes = ("null_key", "other_page", "quarantined", "loadable")
    by_date = logs.selectExpr("ts", outcome_sql).groupBy(
        epoch_ms_to_date("ts").alias("event_date")
    )
    return by_date.agg(
        F.count("*").alias("staged"),
        *(F.expr(f"count_if(fate = '{name}') AS {name}") for name in outcomes),
    )


def _count_play_outcomes(logs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Count the distinct valid plays per event date, split by whether they are already in the fact table."""
    pruned_songplays = songplays.withColumn(
        "hour", hours_since_epoch("start_time")
    ).filter(TimeRanges.of(logs, "ts").hold_hour("hour"))
    stored_keys = pruned_songplays.selectExpr(
        *SONGPLAYS.unique, "true AS stored"
    ).distinct()
    plays = with_fact_columns(
        distinct_plays(passing(filter_play_events(logs), PLAY_RULES))
    )
    by_date = lookup(plays, stored_keys, SONGPLAYS.unique).groupBy(
        epoch_ms_to_date("ts").alias("event_date")
    )
    return by_date.agg(
        F.count("stored").alias("already_stored"),
        F.expr("count_if(stored IS NULL) AS new_plays"),
    )


def find_duplicate_plays(deliveries: DataFrame) -> DataFrame:
    """Return each duplicated play with its copy and session counts, retained session id, and first and last batch."""
    by_play = filter_play_events(deliveries).groupBy(*PLAY_DEDUP_COLUMNS)
    play_stats = by_play.agg(
        F.count("*").alias("copies"),
        F.count_distinct("sessionid").alias("sessions"),
        F.min("sessionid").alias("kept_session_id"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )
    metric_columns = [
        column for column in play_stats.columns if column not in PLAY_DEDUP_COLUMNS
    ]
    duplicates = with_fact_columns(play_stats.filter("copies > 1"))
    return duplicates.select(
        "start_time", "user_id", "level", "song", "artist", *metric_columns
    )


def measure_late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Report how many rows in each batch are older than the high-water mark of all earlier batches, and by how much.

    This shows how far back a load must check for duplicates. The high-water marks are computed from one
    row per batch, and are materialized so that Spark has size statistics when it plans the join.
    """
    previous_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = materialize(
        deliveries.groupBy("batch_no").agg(
            F.max(F.max("ts")).over(previous_batches).alias("mark")
        )
    )
    by_day = lookup(deliveries, high_water_marks, ["batch_no"]).groupBy(
        "batch_no", "mark", period_no("ts", DAY_MS).alias("day")
    )
    by_day = by_day.agg(
        F.count("ts").alias("timed"),
        F.expr("count_if(ts < mark) AS late"),
        F.expr(f"count_if(ts < try_subtract(mark, {7 * DAY_MS})) AS over_week"),
        F.min("ts").alias("earliest"),
    )
    report = by_day.groupBy("batch_no", "mark").agg(
        F.sum("timed").alias("timed_rows"),
        epoch_ms_to_timestamp("mark").alias("high_mark"),
        F.sum("late").alias("late_rows"),
        F.sum("over_week").alias("late_over_week"),
        F.expr("count_if(late > 0) AS late_dates"),
        F.expr(
            "try_subtract(mark, min(earliest) FILTER (WHERE late > 0)) AS max_late_ms"
        ),
    )
    return report.drop("mark")


def find_sequence_gaps(logs: DataFrame) -> DataFrame:
    """Count the sessions with sequence gaps and their missing events, by session start date.

    Apps number the events of a session sequentially, so a skipped number between the first and last
    means an event was lost in transit or has not arrived yet.
    """
    events = filter_user_events(logs).selectExpr(
        "userid", "sessionid", "ts", "try_cast(iteminsession AS int) AS item"
    )
    sessions = events.groupBy("userid", "sessionid").agg(
        F.min("ts").alias("first_ts"),
        F.expr(
            "coalesce(bigint(max(item)) - min(item) + 1 - count(DISTINCT item), 0) AS missing"
        ),
    )
    return sessions.groupBy(epoch_ms_to_date("first_ts").alias("session_date")).agg(
        F.count("*").alias("sessions"),
        F.expr("count_if(missing > 0) AS incomplete_sessions"),
        F.sum("missing").alias("missing_events"),
    )


def find_ignored_changes(
    spec: TableSpec, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the dimension changes a load skips: incoming versions of existing keys that match no stored version.

    ``incoming`` has the dimension's columns and ``batch_no``.
    """
    versions = incoming.groupBy(*spec.columns).agg(
        F.min("batch_no").alias("first_batch")
    )
    stored_counts = stored.groupBy(*spec.key).agg(F.count("*").alias("stored_versions"))
    return lookup(filter_new_rows(versions, stored), stored_counts, spec.key, "inner")
