"""Named graph and machine learning jobs, each run against a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.mining import artists, forecasts, listeners, recommendations
from playmart.model import ARTISTS, SONGPLAYS, STAGING_LOGS, STAGING_SONGS
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import Warehouse

# Rows at or after these cutoffs (UTC) are held out from training for model evaluation.
RECOMMENDATION_CUTOFF = datetime(2020, 10, 11)
FORECAST_CUTOFF = datetime(2020, 12, 20)


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten other artists with the most shared sessions."""
    return artists.find_co_listened_artists(Dataset(spark, data_dir).read(SONGPLAYS))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over in-session artist transitions."""
    return artists.compute_artist_pagerank(Dataset(spark, data_dir).read(SONGPLAYS))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staging and warehouse artist ids that are linked by shared names and are likely the same artist."""
    dataset = Dataset(spark, data_dir)
    stored = dataset.read(ARTISTS).select("artist_id", "name")
    return artists.resolve_artist_identities(
        stored.union(dataset.read(STAGING_SONGS).select("artist_id", "artist_name"))
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-listened artists as a proxy for genre, which the catalogue lacks."""
    return artists.detect_artist_communities(Dataset(spark, data_dir).read(SONGPLAYS))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs whose artist sets have a Jaccard similarity of at least 0.5, without comparing all pairs."""
    return listeners.find_similar_listeners(Dataset(spark, data_dir).read(SONGPLAYS))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by when they listen and their subscription level."""
    return listeners.cluster_listeners_by_habits(
        Dataset(spark, data_dir).read(SONGPLAYS)
    )


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Train on plays before the cutoff, then write and return the top ten unplayed songs for each listener."""
    training_plays = (
        Dataset(spark, data_dir)
        .read(SONGPLAYS)
        .filter(f"start_time < TIMESTAMP_NTZ '{cutoff}'")
    )
    table = Warehouse.scratch(spark).table(recommendations.RECOMMENDATIONS)
    return table.replace(recommendations.recommend_songs(training_plays))


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Predict each recently active listener's probability of being inactive for the two weeks from the cutoff."""
    return forecasts.score_listeners(
        Dataset(spark, data_dir).read(STAGING_LOGS), forecasts.CHURN, cutoff
    )


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Predict each free-tier listener's probability of upgrading in the two weeks from the cutoff."""
    return forecasts.score_listeners(
        Dataset(spark, data_dir).read(STAGING_LOGS), forecasts.UPGRADE, cutoff
    )
