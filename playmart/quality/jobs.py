"""Data quality check and audit jobs, each run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.events import filter_play_events
from playmart.model import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
)
from playmart.plans.dimensions import extract_artists, extract_songs
from playmart.plans.load import load_star
from playmart.quality import columns, comparison, deliveries, keys, profiles
from playmart.sources.dataset import Dataset
from playmart.sources.json_records import LOG_SOURCE
from playmart.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged plays and the song lookup for nulls in columns required by the fact load."""
    dataset = Dataset(spark, data_dir)
    plays = filter_play_events(dataset.read(STAGING_LOGS))
    return columns.check_required_values(
        Warehouse.scratch(spark), plays, dataset.read(SONGS), dataset.read(ARTISTS)
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the byte length of staged strings against the declared column widths."""
    return columns.check_widths(
        Warehouse.scratch(spark), _read_staging_tables(Dataset(spark, data_dir))
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a star schema primary key or the fact table's unique constraint."""
    return keys.duplicate_keys(Dataset(spark, data_dir).snapshot(STAR_TABLES))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the fact table that have no matching dimension row."""
    return keys.dangling_keys(Dataset(spark, data_dir).snapshot(STAR_TABLES))


def warehouse_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from staging and count per-column differences from the stored tables."""
    dataset = Dataset(spark, data_dir)
    rebuilt = Warehouse.scratch(spark)
    load_star(rebuilt, dataset.read(STAGING_LOGS), dataset.read(STAGING_SONGS))
    return comparison.compare_star_schemas(
        dataset.snapshot(STAR_TABLES),
        rebuilt.snapshot(STAR_TABLES),
        Warehouse.scratch(spark),
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and skew of every staging column."""
    return profiles.profile_columns(_read_staging_tables(Dataset(spark, data_dir)))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and value types in the raw logs with the declared schema."""
    return profiles.detect_schema_drift(
        Dataset(spark, data_dir).log_records(), LOG_SOURCE
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged log rows per day by load outcome: dropped, filtered, quarantined, duplicate, stored or new."""
    dataset = Dataset(spark, data_dir)
    return deliveries.reconcile(dataset.read(STAGING_LOGS), dataset.read(SONGPLAYS))


def duplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the play events that the fact load deduplicates."""
    return deliveries.find_duplicate_plays(
        Dataset(spark, data_dir).deliveries(STAGING_LOGS)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data in each batch."""
    return deliveries.measure_late_arrivals(
        Dataset(spark, data_dir).deliveries(STAGING_LOGS)
    )


def lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions with event sequence gaps per day, as a measure of data completeness."""
    return deliveries.find_sequence_gaps(Dataset(spark, data_dir).read(STAGING_LOGS))


def songs_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue updates that the songs load ignores because the song id already exists."""
    dataset = Dataset(spark, data_dir)
    staged_songs = extract_songs(dataset.deliveries(STAGING_SONGS), "batch_no")
    return deliveries.find_ignored_changes(SONGS, staged_songs, dataset.read(SONGS))


def artists_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name and location updates that the artists load ignores because the artist id already exists."""
    dataset = Dataset(spark, data_dir)
    staged_artists = extract_artists(dataset.deliveries(STAGING_SONGS), "batch_no")
    return deliveries.find_ignored_changes(
        ARTISTS, staged_artists, dataset.read(ARTISTS)
    )


def _read_staging_tables(dataset: Dataset) -> dict[str, DataFrame]:
    return {spec.name: dataset.deliveries(spec) for spec in STAGING_TABLES}
