"""Listener similarity by artists played, and segmentation by listening habits."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import filter_matched
from playmart.operators.set_similarity import find_similar_sets
from playmart.runtime import materialize_with_metric

# Each feature is the fraction of a listener's plays that satisfy the condition.
HABIT_FEATURES = {
    "night": "hour(start_time) BETWEEN 0 AND 5",
    "morning": "hour(start_time) BETWEEN 6 AND 11",
    "afternoon": "hour(start_time) BETWEEN 12 AND 17",
    "evening": "hour(start_time) BETWEEN 18 AND 23",
    "weekend": "dayofweek(start_time) IN (1, 7)",
    "paid": "level <=> 'paid'",
}


def find_similar_listeners(
    songplays: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_artists: int = 5
) -> DataFrame:
    """Find listener pairs whose sets of played artists have a Jaccard similarity of at least ``min_jaccard``."""
    pairs = find_similar_sets(
        filter_matched(songplays, "artist_id"),
        "user_id",
        "artist_id",
        min_jaccard,
        min_artists,
    )
    return pairs.toDF("user_id", "other_user_id", "shared_artists", "jaccard")


def cluster_listeners_by_habits(
    songplays: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each listener's habit features and k-means ``segment``. Features are fractions, so need no scaling."""
    aggregates = [
        F.expr(f"avg(int({condition})) AS {feature}")
        for feature, condition in HABIT_FEATURES.items()
    ]
    has_variance_expr = " OR ".join(
        f"min({feature}) < max({feature})" for feature in HABIT_FEATURES
    )
    features, has_variance = materialize_with_metric(
        songplays.groupBy("user_id").agg(*aggregates), has_variance_expr
    )
    # Spark's k-means fails on fewer than two distinct points.
    if not has_variance:
        return features.withColumn("segment", F.lit(0))
    vectorized = features.withColumn(
        "features", array_to_vector(F.array(*HABIT_FEATURES))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    ).fit(vectorized)
    return model.transform(vectorized).drop("features")
