"""Approximate aggregations that use bounded-size sketches to avoid the shuffle cost of exact counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import filter_matched
from playmart.functions.instants import format_year_month
from playmart.model import TableSpec

DAILY_AUDIENCES = TableSpec(
    "daily_audiences",
    {
        "artist_id": "string",
        "play_date": "date",
        "plays": "bigint",
        "audience": "binary",
    },
)

# 2**13 HyperLogLog buckets: about 4 KB at most, and a standard error of 1.2%.
AUDIENCE_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A single task merges each level's quantile summaries, so cap the number of tasks that produce them. A shuffle
# before the coalesce keeps this cap from reducing scan parallelism.
_QUANTILE_TASKS = 4_096
# Per-task frequent-items sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_audiences(songplays: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of listeners for each artist and day.

    The sketches are mergeable, so sketches for new plays can be appended to the stored ones.
    """
    by_artist_and_day = filter_matched(songplays, "artist_id").groupBy(
        "artist_id", F.expr("date(start_time) AS play_date")
    )
    return by_artist_and_day.agg(
        F.count("*").alias("plays"),
        F.expr(f"hll_sketch_agg(user_id, {AUDIENCE_BITS}) AS audience"),
    )


def estimate_audience_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into each artist's exact plays and estimated listeners, per month and for ``all`` time."""
    total_plays = F.sum("plays").alias("plays")
    merged_sketch = F.hll_union_agg("audience").alias("audience")
    monthly_sketches = daily_sketches.groupBy(
        "artist_id", format_year_month("play_date").alias("month")
    ).agg(total_plays, merged_sketch)
    by_period = monthly_sketches.selectExpr(
        "*", "explode(array(month, 'all')) AS period"
    ).groupBy("artist_id", "period")
    return by_period.agg(
        total_plays, F.expr("hll_sketch_estimate(hll_union_agg(audience)) AS listeners")
    )


def estimate_length_quantiles(
    plays: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the approximate played song length for each level and percentile, with the level's play count."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    fractions_expr = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    play_lengths = plays.filter("level IS NOT NULL AND length IS NOT NULL").select(
        "level", "length"
    )
    by_level = play_lengths.hint("rebalance").coalesce(_QUANTILE_TASKS).groupBy("level")
    level_stats = by_level.agg(
        F.count("*").alias("plays"),
        F.expr(
            f"percentile_approx(length, {fractions_expr}, {QUANTILE_ACCURACY}) AS lengths"
        ),
    )
    quantiles = level_stats.selectExpr(
        "level",
        "plays",
        f"inline(arrays_zip({percentiles_expr}, lengths)) AS (pct, length)",
    )
    return quantiles.select("level", "pct", "plays", "length")


def find_frequent_songs(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every (song, artist) pair with at least ``min_share`` of all plays, and none below half that share.

    Plays are counted in one pass with a frequent-items sketch, whose error is at most 3.5 * total plays / capacity.
    The capacity is sized to keep the error in a pair's share under a quarter of ``min_share``, and results are
    filtered at three quarters of ``min_share``.
    """
    sketch_capacity = math.ceil(16 / min_share)
    encoded_items = plays.filter("song IS NOT NULL AND artist IS NOT NULL").selectExpr(
        "concat(length(song), ':', song, artist) AS item",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    )
    partial_sketches = encoded_items.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(item, {sketch_capacity}) AS sketch"),
        F.count("*").alias("plays"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketches to merge.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_capacity}) AS sketch"),
        F.sum("plays").alias("total_plays"),
    )
    estimated_counts = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (item, plays)",
        "total_plays",
    )
    heavy_hitters = estimated_counts.filter(
        f"plays >= total_plays * {0.75 * min_share}D"
    ).selectExpr(
        "*",
        "int(substring_index(item, ':', 1)) AS song_length",
        "substring(item, instr(item, ':') + 1) AS names",
    )
    return heavy_hitters.selectExpr(
        "left(names, song_length) AS song",
        "substring(names, song_length + 1) AS artist",
        "plays",
        "total_plays",
    )
