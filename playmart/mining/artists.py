"""Artist relationships based on shared names, session co-occurrence and play transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import filter_matched
from playmart.operators.cooccurrence import find_top_partners
from playmart.operators.graphs import detect_communities, connected_components, pagerank
from playmart.operators.joins import lookup
from playmart.reports.journeys import SESSION_KEY, get_consecutive_plays
from playmart.runtime import materialize


def find_co_listened_artists(songplays: DataFrame, top_n: int = 10) -> DataFrame:
    """For each artist, return the ``top_n`` other artists with the most shared sessions."""
    partners = find_top_partners(
        filter_matched(songplays, "artist_id"), SESSION_KEY, "artist_id", top_n
    )
    return partners.toDF(
        "artist_id", "other_artist_id", "place", "shared_sessions", "jaccard"
    )


def count_artist_transitions(songplays: DataFrame) -> DataFrame:
    """Count artist transitions between consecutive matched plays in a session, as (source, target, weight) edges.

    The source is null for the first play of a session, and may equal the target.
    """
    plays = get_consecutive_plays(filter_matched(songplays, "artist_id"), "artist_id")
    return (
        plays.groupBy("previous", "artist_id")
        .count()
        .toDF("source", "target", "weight")
    )


def compute_artist_pagerank(
    songplays: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's PageRank, using in-session transitions between different artists as edges."""
    transitions = materialize(count_artist_transitions(songplays))
    nodes = transitions.selectExpr("target AS node").distinct()
    return pagerank(
        nodes, transitions.filter("source <> target"), iterations, damping
    ).toDF("artist_id", "score")


def resolve_artist_identities(names: DataFrame) -> DataFrame:
    """Group artist ids that are transitively linked by shared names, given (artist_id, name) rows.

    Names are lowercased and trimmed before comparison. Each id is linked only to the minimum id for
    its name, so the edge count is linear rather than quadratic in the number of ids per name.
    """
    normalized = names.filter("artist_id IS NOT NULL").selectExpr(
        "artist_id", "nullif(trim(lower(name)), '') AS name"
    )
    normalized = materialize(normalized.distinct())
    min_ids = normalized.groupBy("name").agg(F.min("artist_id").alias("target"))
    edges = lookup(normalized, min_ids, ["name"], "inner").withColumnRenamed(
        "artist_id", "source"
    )

    components = connected_components(edges).toDF("artist_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    artist_ids = (
        normalized.select("artist_id").distinct().join(components, "artist_id", "left")
    )
    grouped = artist_ids.withColumn("group_id", F.coalesce("group_id", "artist_id"))
    return lookup(grouped, group_sizes, ["group_id"]).fillna(1, ["group_size"])


def detect_artist_communities(songplays: DataFrame) -> DataFrame:
    """Assign every played artist to a community of artists that are played together in sessions.

    Each transition between two artists adds an undirected edge, so every play contributes and a long session adds
    no more edges than it has plays. Communities maximise modularity, which discounts edges explained by popularity
    alone, so a very popular artist doesn't merge unrelated communities. ``community_id`` is the id of
    the community's most played artist. An artist with no edges forms a singleton community.
    """
    symmetrize_expr = "stack(2, source, target, target, source) AS (source, target)"
    edges = (
        count_artist_transitions(songplays)
        .filter("source <> target")
        .selectExpr(symmetrize_expr, "weight")
    )
    communities = detect_communities(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )

    play_counts = (
        filter_matched(songplays, "artist_id")
        .groupBy("artist_id")
        .agg(F.count("*").alias("plays"))
    )
    assignments = materialize(
        play_counts.join(
            communities.toDF("artist_id", "community"), "artist_id", "left"
        )
    )
    community_stats = assignments.groupBy("community").agg(
        F.expr("min(struct(-plays, artist_id)).artist_id AS leader"),
        F.count("*").alias("members"),
    )
    return lookup(assignments, community_stats, ["community"]).selectExpr(
        "artist_id",
        "coalesce(leader, artist_id) AS community_id",
        "coalesce(members, 1) AS community_size",
        "plays",
    )
