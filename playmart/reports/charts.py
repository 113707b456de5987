"""Song and artist rankings. Each fact table row counts as one play; plays with no matched song are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.events import filter_matched
from playmart.functions.instants import week_start
from playmart.operators.joins import lookup
from playmart.operators.ranking import top_n_per_group
from playmart.runtime import materialize


def get_top_songs(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` most played songs with title, artist name, plays, listeners and paid plays."""
    song_metrics = (
        filter_matched(songplays, "song_id")
        .groupBy("song_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.expr("count_if(level = 'paid') AS paid_plays"),
        )
    )
    order_by = [F.desc("plays"), "song_id"]
    chart = (
        song_metrics.orderBy(*order_by)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
    songs_with_artist = lookup(songs, _get_artist_names(artists), ["artist_id"])
    labels = songs_with_artist.groupBy("song_id").agg(
        F.min("title").alias("title"), F.min("artist_name").alias("artist_name")
    )
    return chart.join(labels, "song_id", "left").select(
        "song_id", "place", "title", "artist_name", "plays", "listeners", "paid_plays"
    )


def build_weekly_artist_chart(
    songplays: DataFrame, artists: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` artists per week, with their previous week's rank and cumulative weeks on the chart.

    The previous rank can be far outside the top N. Ranking all artists would put each week in a single
    task, so it is computed by counting the artists ranked at or above the charted artist.
    """
    by_week_and_artist = filter_matched(songplays, "artist_id").groupBy(
        week_start("start_time").alias("week_start"), "artist_id"
    )
    counts = materialize(by_week_and_artist.agg(F.count("*").alias("plays")))
    chart = top_n_per_group(
        counts, ["week_start"], [F.desc("plays"), "artist_id"], top_n
    )
    previous_counts = counts.selectExpr(
        "week_start + 7 AS week_start", "artist_id", "plays AS plays_before"
    )
    chart = materialize(
        chart.join(previous_counts, ["week_start", "artist_id"], "left")
    )

    artist_pairs = lookup(
        previous_counts.toDF("week_start", "rival_id", "rival_plays"),
        chart,
        ["week_start"],
        "inner",
    )
    ranked_at_or_above = artist_pairs.filter(
        "rival_plays > plays_before OR rival_plays = plays_before AND rival_id <= artist_id"
    )
    previous_ranks = ranked_at_or_above.groupBy("week_start", "artist_id").agg(
        F.expr("int(count(*)) AS previous_place")
    )
    with_previous_rank = chart.join(previous_ranks, ["week_start", "artist_id"], "left")
    return with_previous_rank.join(
        _get_artist_names(artists), "artist_id", "left"
    ).selectExpr(
        "week_start",
        "artist_id",
        "place",
        "artist_name",
        "plays",
        "previous_place",
        "count(*) OVER (PARTITION BY artist_id ORDER BY week_start) AS weeks_on_chart",
    )


def get_top_songs_by_location(songplays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` songs per location, with their local play share and its ``lift`` over the global share."""
    counts = materialize(
        filter_matched(songplays, "song_id")
        .groupBy("location", "song_id")
        .agg(F.count("*").alias("plays"))
    )
    location_totals = counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    song_totals = counts.groupBy("song_id").agg(F.sum("plays").alias("song_plays"))
    chart = top_n_per_group(
        counts, ["location"], [F.desc("plays"), "song_id"], top_n
    ).join(location_totals, "location")
    with_totals = lookup(chart, song_totals, ["song_id"]).withColumn(
        "all_plays", counts.select(F.sum("plays")).scalar()
    )
    return with_totals.selectExpr(
        "location",
        "song_id",
        "place",
        "plays",
        "plays / location_plays AS local_share",
        "(plays / location_plays) / (song_plays / all_plays) AS lift",
    )


def _get_artist_names(artists: DataFrame) -> DataFrame:
    return artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
