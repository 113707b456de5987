"""The insert-only dimensions: songs, artists and time. Loads never update existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.events import PLAY_RULES, TIME_RULES
from playmart.functions.instants import extract_calendar_fields, epoch_ms_to_timestamp
from playmart.model import ARTISTS, SONG_KEYS, SONGPLAYS, SONGS, TIME
from playmart.operators.constraints import drop_null_keys, passing
from playmart.operators.merge import filter_new_keys
from playmart.operators.pruning import TimeRanges
from playmart.operators.ranking import min_row_per_key
from playmart.sources.tables import Draft, Table
from playmart.sources.warehouse import Warehouse

# Metadata key under which the time table records the last fact table version it has processed.
_FACT_VERSION_KEY = "songplays_version"


def extract_songs(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the song columns and ``extra_cols`` from staged records that have both a song id and an artist id."""
    return drop_null_keys(staged, SONG_KEYS).select(*SONGS.columns, *extra_cols)


def extract_artists(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the artist columns and ``extra_cols`` from staged records that have both a song id and an artist id."""
    attributes = [
        f"artist_{column} AS {column}"
        for column in ARTISTS.columns
        if column not in ARTISTS.key
    ]
    return drop_null_keys(staged, SONG_KEYS).selectExpr(
        *ARTISTS.key, *attributes, *extra_cols
    )


def draft_songs(
    warehouse: Warehouse, staged: DataFrame, all_versions: bool = False
) -> Draft:
    """Draft songs with new ids, keeping the smallest row per id, or all distinct rows if ``all_versions`` is set."""
    return _draft_new_rows(warehouse.table(SONGS), extract_songs(staged), all_versions)


def draft_artists(
    warehouse: Warehouse, staged: DataFrame, all_versions: bool = False
) -> Draft:
    """Draft artists with new ids, keeping the smallest row per id, or all distinct rows if ``all_versions`` is set."""
    return _draft_new_rows(
        warehouse.table(ARTISTS), extract_artists(staged), all_versions
    )


def draft_time(
    time_dim: Table, df: DataFrame, time_ranges: TimeRanges | None = None
) -> Draft:
    """Draft a row for each ``start_time`` in ``df`` that is missing from the time dimension.

    Pass ``time_ranges`` that cover ``df``, if already known, to avoid an extra scan.
    """
    timestamps = df.select(*TIME.key).distinct()
    if time_dim.has_files:
        stored = time_dim.read(
            time_ranges or TimeRanges.of_timestamps(df, "start_time")
        )
        timestamps = timestamps.join(stored, list(TIME.key), "left_anti")
    return time_dim.draft(
        time_dim.in_order(timestamps).withColumns(extract_calendar_fields("start_time"))
    )


def draft_time_from_plays(warehouse: Warehouse, events: DataFrame) -> Draft:
    """Draft the missing time dimension rows that the fact table will need once ``events`` are appended.

    This covers the timestamps of valid events and of any plays written by other means since the last such
    draft. It need not wait for the fact table write, but must be committed immediately after it.
    """
    fact = warehouse.table(SONGPLAYS)
    time_dim = warehouse.table(TIME)
    unprocessed = fact.written_since(
        time_dim.head.notes.get(_FACT_VERSION_KEY, 0)
    ).select("start_time")
    timestamps = unprocessed.union(_extract_start_times(passing(events, PLAY_RULES)))
    return draft_time(time_dim, timestamps).noting(_FACT_VERSION_KEY, fact.version + 1)


def draft_time_from_events(warehouse: Warehouse, events: DataFrame) -> Draft:
    """Draft the missing time dimension rows for staged events, whether or not they are valid plays."""
    return draft_time(warehouse.table(TIME), _extract_start_times(events))


def _extract_start_times(events: DataFrame) -> DataFrame:
    return passing(events, TIME_RULES).select(
        epoch_ms_to_timestamp("ts").alias("start_time")
    )


def _draft_new_rows(table: Table, incoming: DataFrame, all_versions: bool) -> Draft:
    new_rows = filter_new_keys(incoming, table.read(), table.spec.key)
    deduplicated = (
        new_rows.distinct()
        if all_versions
        else min_row_per_key(new_rows, table.spec.key)
    )
    return table.draft(deduplicated.orderBy(*table.spec.columns))
