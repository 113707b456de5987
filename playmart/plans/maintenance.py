"""Table maintenance and repair operations.

Each commits one new version atomically, so readers never see a partial update. A repair finds the affected rows
first and rewrites only the daily partitions or write batches containing them, so a valid table is not rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import TRACK_COLUMNS, nullify_unmatched_id, filter_play_events
from playmart.functions.instants import extract_calendar_fields
from playmart.matching.catalogue import extract_staged_tracks, min_id_pair
from playmart.model import SONG_KEYS, SONGPLAYS
from playmart.operators.constraints import (
    breaks_any,
    drop_null_keys,
    not_null,
    find_duplicate_keys,
)
from playmart.operators.joins import lookup
from playmart.operators.pruning import TimeRanges
from playmart.operators.ranking import min_row_per_key
from playmart.plans.songplays import with_fact_columns
from playmart.runtime import dropping_intermediates, materialize
from playmart.sources.tables import Table


def delete_null_keys(
    table: Table, keys: Sequence[str], first_step: int = 1
) -> DataFrame:
    """Delete rows with a null in any of ``keys``, in a single rewrite.

    The returned report lists each key as a separate delete step; a row is counted under its first null key.
    """
    original_df = table.read()
    table.rewrite(
        affected=lambda df: df.filter(breaks_any(not_null(*keys))),
        change=lambda df: drop_null_keys(df, keys),
    )

    # count() over multiple columns counts only the rows where all of them are non-null.
    remaining_count_exprs = [
        f"count({', '.join(['1', *keys[:num_keys]])})"
        for num_keys in range(len(keys) + 1)
    ]
    stack_args = ", ".join(
        f"{first_step + step}, '{table.spec.name}', '{key}', sizes[{step}] - sizes[{step + 1}], sizes[{step + 1}]"
        for step, key in enumerate(keys)
    )
    return original_df.selectExpr(
        f"array({', '.join(remaining_count_exprs)}) AS sizes"
    ).selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (step_no, table_name, column_name, rows_deleted, rows_left)"
    )


def rewrite_sorted(table: Table) -> DataFrame:
    """Rewrite a table into files with non-overlapping key ranges to enable data skipping on range scans.

    Rows with the same key share a file. Late-arriving plays have high ids, which rules out daily partitioning, so
    every load has to open the rewritten files until :func:`compact` is run.
    """
    return table.replace_undivided(table.read().orderBy(*table.spec.key))


def compact(table: Table) -> None:
    """Compact the small files left by appends, in key order and per partition if the table is partitioned by day."""
    if table.has_files:
        table.merge(table.head.folders)


def compute_daily_checksums(songplays: DataFrame) -> DataFrame:
    """Compute aggregates per play date that any rewrite of the fact table must preserve."""
    return songplays.groupBy(F.expr("date(start_time) AS play_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("songplay_id").alias("distinct_ids"),
        F.min("songplay_id").alias("min_id"),
        F.max("songplay_id").alias("max_id"),
        F.expr(
            "sum(octet_length(level) + octet_length(location) + octet_length(user_agent)) AS text_bytes"
        ),
    )


@dropping_intermediates()
def remove_repeats(table: Table) -> DataFrame:
    """Deduplicate a table on its unique columns, falling back to its primary key, and return the table.

    Keeps the minimum row per key, comparing the other columns from left to right. In the fact table that is
    the play with the lowest id; in a dimension it is the version that a load would have selected.
    """
    dedup_key = table.spec.unique or table.spec.key
    duplicate_keys = find_duplicate_keys(table.read(), dedup_key)

    def find_duplicate_rows(df: DataFrame) -> DataFrame:
        return lookup(df, duplicate_keys, dedup_key, "left_semi")

    def deduplicate(df: DataFrame) -> DataFrame:
        unique_rows = lookup(df, duplicate_keys, dedup_key, "left_anti")
        return unique_rows.union(min_row_per_key(find_duplicate_rows(df), dedup_key))

    table.rewrite(find_duplicate_rows, deduplicate)
    return table.read()


def backfill_song_ids(
    fact_table: Table, logs: DataFrame, staged_songs: DataFrame
) -> DataFrame:
    """Backfill the song and artist ids of unmatched plays from newly staged songs, and return the updated rows.

    The fact table doesn't store the track columns, so only plays whose events are in ``logs`` can be backfilled.
    """
    plays = filter_play_events(logs)
    is_unmatched = f"{nullify_unmatched_id('song_id')} IS NULL"
    time_ranges = TimeRanges.of(plays, "ts")
    unmatched_plays = fact_table.read(during=time_ranges).filter(is_unmatched)

    tracks = (
        extract_staged_tracks(staged_songs).groupBy(*TRACK_COLUMNS).agg(min_id_pair())
    )
    unmatched_keys = materialize(unmatched_plays.select(*SONGPLAYS.unique).distinct())
    matched_events = lookup(
        lookup(with_fact_columns(plays), unmatched_keys, SONGPLAYS.unique, "left_semi"),
        tracks,
        TRACK_COLUMNS,
        "inner",
    )
    matched_ids = materialize(
        matched_events.groupBy(*SONGPLAYS.unique).agg(F.min("ids").alias("ids"))
    )

    def apply_matched_ids(df: DataFrame, how: str) -> DataFrame:
        id_exprs = {
            key: F.expr(f"if({is_unmatched} AND ids IS NOT NULL, ids.{key}, {key})")
            for key in SONG_KEYS
        }
        return (
            lookup(df, matched_ids, SONGPLAYS.unique, how)
            .withColumns(id_exprs)
            .drop("ids")
        )

    fact_table.rewrite(
        affected=lambda df: apply_matched_ids(df.filter(is_unmatched), "inner"),
        change=lambda df: apply_matched_ids(df, "left"),
        during=time_ranges,
    )
    return apply_matched_ids(unmatched_plays, "inner")


def repair_calendar(time_table: Table) -> DataFrame:
    """Recompute incorrect calendar fields, and return the repaired rows with their ``wrong_fields`` count."""
    original_df = time_table.read()
    expected_fields = extract_calendar_fields("start_time")
    mismatch_count = sum(
        (~expected.eqNullSafe(F.col(field))).cast("int")
        for field, expected in expected_fields.items()
    )

    def find_invalid_rows(df: DataFrame) -> DataFrame:
        return df.withColumn("wrong_fields", mismatch_count).filter("wrong_fields > 0")

    time_table.rewrite(find_invalid_rows, lambda df: df.withColumns(expected_fields))
    return find_invalid_rows(original_df).withColumns(expected_fields)
