"""Recommend songs that a listener has not played yet.

The model combines two signals: the listener's affinity for the artist and the song's global
popularity. A song's score is

    the artist's share of the listener's plays * the song's share of the artist's (listener, song) pairs
    + the song's share of all (listener, song) pairs.

The top-N result is exact, although no listener is scored against the whole catalogue. Songs are ranked by listener
count in per-artist charts and a global chart, and neither song share increases further down a chart. The candidates
can therefore be limited to the top unplayed songs in the global chart and in the charts of the listener's artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import nullify_unmatched_id, filter_matched
from playmart.model import TableSpec
from playmart.operators.joins import null_safe_join, lookup
from playmart.operators.ranking import add_row_numbers, top_n_per_group
from playmart.operators.sequences import with_position
from playmart.runtime import materialize, materialize_with_metric

RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"user_id": "bigint", "place": "int", "song_id": "string", "score": "double"},
    key=("user_id", "place"),
)

# Added to denominators to down-weight shares based on only one or two plays.
SMOOTHING = 2
# Number of chart positions per chunk when splitting a chart across tasks.
STRETCH = 10_000


def recommend_songs(songplays: DataFrame, size: int = 10) -> DataFrame:
    """Return each listener's top ``size`` unplayed songs from ``songplays``, or all of them if there are fewer."""
    plays = filter_matched(songplays, "song_id")
    interactions = plays.groupBy("user_id", "song_id").agg(F.count("*").alias("plays"))
    interactions, num_pairs = materialize_with_metric(interactions, "count(*)")
    songs = _rank_songs_by_popularity(plays, interactions).selectExpr(
        "*", f"listeners / {max(num_pairs, 1)}D AS popularity"
    )
    charts = materialize(_build_charts(songs))

    positions = _generate_candidate_positions(
        _compute_artist_affinity(interactions, charts), size
    )
    candidates = null_safe_join(positions, charts, ["chart", "position"], "inner")
    scored = candidates.groupBy("user_id", "song_id").agg(
        F.expr("max(liking * share + popularity) AS score")
    )
    unplayed = scored.join(interactions, ["user_id", "song_id"], "left_anti")
    return top_n_per_group(
        unplayed, ["user_id"], [F.desc("score"), "song_id"], size
    ).select(*RECOMMENDATIONS.columns)


def _rank_songs_by_popularity(plays: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each song with its artist, listener count and global ``rank`` by listener count."""
    song_artists = plays.select("song_id", "artist_id").distinct()
    artists = song_artists.groupBy("song_id").agg(
        F.expr(f"min({nullify_unmatched_id('artist_id')}) AS artist_id")
    )
    songs = (
        interactions.groupBy("song_id")
        .agg(F.count("*").alias("listeners"))
        .join(artists, "song_id")
    )
    return add_row_numbers(songs.orderBy(F.desc("listeners"), "song_id"), "rank")


def _build_charts(songs: DataFrame) -> DataFrame:
    """Return each song's ``position`` in its artist's ``chart`` and in the global chart (null ``chart``)."""
    with_artist = songs.filter("artist_id IS NOT NULL")
    artist_totals = with_artist.groupBy("artist_id").agg(
        F.expr(f"sum(listeners) + {SMOOTHING} AS audience")
    )
    ranked = with_position(
        with_artist, ["artist_id"], ["rank"], F.expr(f"rank div {STRETCH}")
    )
    artist_charts = lookup(ranked, artist_totals, ["artist_id"]).selectExpr(
        "artist_id AS chart",
        "position",
        "song_id",
        "listeners / audience AS share",
        "popularity",
    )
    return artist_charts.union(
        songs.selectExpr("NULL", "rank", "song_id", "0D", "popularity")
    )


def _compute_artist_affinity(interactions: DataFrame, charts: DataFrame) -> DataFrame:
    """Compute the artist affinity (``liking``) and played ``songs`` count for each chart a listener has played from."""
    user_totals = interactions.groupBy("user_id").agg(
        F.sum("plays").alias("all_plays"), F.count("*").alias("all_songs")
    )
    with_artist = lookup(
        interactions,
        charts.filter("chart IS NOT NULL").select("song_id", "chart"),
        ["song_id"],
        "inner",
    )
    counts = with_artist.groupBy("user_id", "chart").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("songs")
    )
    affinities = lookup(counts, user_totals, ["user_id"]).selectExpr(
        "user_id", "chart", "songs", f"plays / (all_plays + {SMOOTHING}) AS liking"
    )
    return affinities.union(
        user_totals.selectExpr("user_id", "NULL", "all_songs", "0D")
    )


def _generate_candidate_positions(affinities: DataFrame, size: int) -> DataFrame:
    """Explode each (listener, chart) row into enough ``position`` rows to cover ``size`` unplayed songs."""
    chunks = affinities.selectExpr(
        "*", f"explode(sequence(1L, songs + {size}, {STRETCH}L)) AS top"
    ).hint("rebalance")
    positions_expr = f"sequence(top, least(top + {STRETCH - 1}, songs + {size}))"
    return chunks.selectExpr(
        "user_id", "chart", "liking", f"explode({positions_expr}) AS position"
    )
