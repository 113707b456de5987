"""Entry points for the matching jobs. Each job reads from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.events import filter_play_events
from playmart.matching.catalogue import build_catalogue
from playmart.matching.diagnosis import diagnose_unmatched_tracks, match_on_concat_key
from playmart.matching.recovery import match_misspelt_titles, match_tolerantly
from playmart.model import ARTISTS, SONGS, STAGING_LOGS
from playmart.sources.dataset import Dataset


def song_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from title, artist name and duration to ids, marking ambiguous keys."""
    data = Dataset(spark, data_dir)
    return build_catalogue(data.read(SONGS), data.read(ARTISTS))


def play_match_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched tracks with their failure reason, play count and listener count."""
    data = Dataset(spark, data_dir)
    return diagnose_unmatched_tracks(
        filter_play_events(data.read(STAGING_LOGS)),
        data.read(SONGS),
        data.read(ARTISTS),
    )


def concat_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays on an undelimited concatenated key and flag false matches caused by key collisions."""
    data = Dataset(spark, data_dir)
    return match_on_concat_key(
        filter_play_events(data.read(STAGING_LOGS)),
        data.read(SONGS),
        data.read(ARTISTS),
    )


def tolerant_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs for unmatched plays that differ only in case, whitespace, Unicode form or length (up to 1 second)."""
    data = Dataset(spark, data_dir)
    return match_tolerantly(
        filter_play_events(data.read(STAGING_LOGS)),
        data.read(SONGS),
        data.read(ARTISTS),
    )


def misspelt_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs for unmatched plays whose title has one or two typos."""
    data = Dataset(spark, data_dir)
    return match_misspelt_titles(
        filter_play_events(data.read(STAGING_LOGS)),
        data.read(SONGS),
        data.read(ARTISTS),
    )
