"""Reporting jobs, each run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.events import filter_play_events, filter_user_events
from playmart.model import ARTISTS, SONGPLAYS, SONGS, STAGING_LOGS, TIME, USERS
from playmart.reports import audience, charts, journeys, sketches
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import Warehouse


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs with title, artist and audience metrics."""
    dataset = Dataset(spark, data_dir)
    return charts.get_top_songs(
        dataset.read(SONGPLAYS), dataset.read(SONGS), dataset.read(ARTISTS)
    )


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists per week, with their previous week's rank and weeks on the chart."""
    dataset = Dataset(spark, data_dir)
    return charts.build_weekly_artist_chart(
        dataset.read(SONGPLAYS), dataset.read(ARTISTS)
    )


def location_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs per location, with the lift over their global play share."""
    return charts.get_top_songs_by_location(Dataset(spark, data_dir).read(SONGPLAYS))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening activity by the time dimension's weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return audience.summarise_listening_hours(
        dataset.read(SONGPLAYS), dataset.read(TIME)
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by month, level and gender, including all subtotals."""
    dataset = Dataset(spark, data_dir)
    return audience.build_audience_cube(dataset.read(SONGPLAYS), dataset.read(USERS))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening metrics and the top artist for each user in the users dimension."""
    dataset = Dataset(spark, data_dir)
    return audience.build_listener_profiles(
        dataset.read(USERS), dataset.read(SONGPLAYS), dataset.read(SONGS)
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners for every date."""
    return audience.count_rolling_listeners(Dataset(spark, data_dir).read(SONGPLAYS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention by cohort (week of first play)."""
    return audience.compute_weekly_retention(Dataset(spark, data_dir).read(SONGPLAYS))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start and end time, event and play counts, entry and exit page, and longest pause."""
    return journeys.summarise_sessions(
        filter_user_events(Dataset(spark, data_dir).read(STAGING_LOGS))
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each listener's history of free and paid periods, which the users dimension overwrites."""
    return journeys.compute_level_periods(
        filter_play_events(Dataset(spark, data_dir).read(STAGING_LOGS))
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners who visit the upgrade page and then subscribe, with the mean time to convert."""
    return journeys.build_subscription_funnel(
        filter_user_events(Dataset(spark, data_dir).read(STAGING_LOGS))
    )


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-to-song transition counts and probabilities within sessions."""
    return journeys.compute_song_transitions(Dataset(spark, data_dir).read(SONGPLAYS))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return journeys.compute_daily_peak_concurrency(
        filter_play_events(Dataset(spark, data_dir).read(STAGING_LOGS))
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a daily sketch of each artist's listeners, and estimate monthly and all-time distinct listeners."""
    daily_sketches = sketches.daily_audiences(Dataset(spark, data_dir).read(SONGPLAYS))
    return sketches.estimate_audience_by_period(
        Warehouse.scratch(spark).table(sketches.DAILY_AUDIENCES).append(daily_sketches)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of played song length per subscription level."""
    return sketches.estimate_length_quantiles(
        filter_play_events(Dataset(spark, data_dir).read(STAGING_LOGS))
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs in bounded memory, including songs missing from the catalogue."""
    return sketches.find_frequent_songs(
        filter_play_events(Dataset(spark, data_dir).read(STAGING_LOGS))
    )
