"""Named streaming jobs. Each replays a dataset folder as a stream into a new warehouse and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.instants import epoch_ms_to_date
from playmart.model import (
    ARTISTS,
    DIMENSIONS,
    PLAY_PAGE,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_TABLES,
    TableSpec,
)
from playmart.plans.export import denormalize_plays
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import Warehouse
from playmart.streaming import activity, loads
from playmart.streaming.epochs import BatchHandler
from playmart.streaming.replay import (
    replay_staged_batches,
    replay_landing,
    replay_records,
)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the star schema from incoming JSON files; return each play joined to its dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay_landing("star", dataset.log_records(), dataset.song_records(), warehouse)
    denormalized_df = denormalize_plays(
        warehouse.read(SONGPLAYS), *map(warehouse.read, DIMENSIONS)
    )
    return denormalized_df.select(
        *SONGPLAYS.columns,
        "last_name",
        "user_level",
        "title",
        "artist_name",
        "week",
        "weekday",
    )


def stream_stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming log files; return each day's row, play and user counts and its latest timestamp."""
    warehouse = Warehouse.scratch(spark)
    replay_records(
        Dataset(spark, data_dir).log_records(), loads.stage_log_records, warehouse
    )
    by_date = warehouse.read(STAGING_LOGS).groupBy(
        epoch_ms_to_date("ts").alias("event_date")
    )
    return by_date.agg(
        F.count("*").alias("staged_rows"),
        F.expr(f"count_if(page = '{PLAY_PAGE}') AS plays"),
        F.count_distinct("userid").alias("users"),
        F.max("ts").alias("last_ts"),
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the fact and time tables from the event stream; return the fact table."""
    return _replay_logs(spark, data_dir, loads.load_plays, SONGS, ARTISTS).read(
        SONGPLAYS
    )


def stream_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest subscription level by event time; return the users with that level's timestamp."""
    return loads.current_levels(_replay_logs(spark, data_dir, loads.track_user_levels))


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact play, session and listener counts; return one row per hour."""
    return activity.hourly_plays(
        _replay_logs(spark, data_dir, activity.count_hourly_plays)
    )


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain play counts per song and sliding 24-hour window; return the top five songs of each window."""
    return activity.trending_songs(
        _replay_logs(spark, data_dir, activity.count_window_plays)
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events into visits that end after 30 minutes of inactivity; return the visits."""
    return activity.current_visits(_replay_logs(spark, data_dir, activity.merge_visits))


def stream_late_catalogue_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of plays with a stream of songs, regardless of arrival order; return the matches."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staged_batches = [dataset.deliveries(spec) for spec in STAGING_TABLES]
    replay_staged_batches(
        staged_batches, loads.match_late_songs, warehouse, combine=loads.plays_and_songs
    )
    return warehouse.read(loads.PLAY_MATCHES).drop("ts")


def _replay_logs(
    spark: SparkSession, data_dir: str, step: BatchHandler, *stored: TableSpec
) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(*stored)
    replay_staged_batches([dataset.deliveries(STAGING_LOGS)], step, warehouse)
    return warehouse
