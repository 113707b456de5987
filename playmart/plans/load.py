"""End-to-end load: stage a batch, then update the five star schema tables.

Each table is committed atomically, and each step adds only the data missing from its table. Loads are therefore
idempotent: rerunning a failed load completes it, and rerunning a completed load changes no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import filter_play_events, filter_user_events
from playmart.model import ARTISTS, PLAY_PAGE, SONGPLAYS, SONGS, TIME, UNMATCHED, USERS
from playmart.operators.joins import union_all
from playmart.plans.dimensions import (
    draft_artists,
    draft_songs,
    draft_time_from_events,
    draft_time_from_plays,
)
from playmart.plans.quarantine import (
    draft_rejected_events,
    require_sound_logs,
    require_sound_songs,
)
from playmart.plans.songplays import draft_songplays
from playmart.plans.staging import stage
from playmart.plans.users import draft_users
from playmart.runtime import dropping_intermediates, run_concurrently
from playmart.sources.json_records import (
    LOG_SOURCE,
    SONG_SOURCE,
    JsonSource,
    read_records,
)
from playmart.sources.tables import commit_in_order
from playmart.sources.warehouse import Warehouse

# Rows written by a load, keyed by table name: the full table for users, the inserted rows for the others.
RowsByTable = dict[str, DataFrame]


@dataclass(frozen=True)
class LoadOptions:
    """Configuration options for a load.

    page: the page whose events populate songplays and users; None includes all pages.
    time_from_log: populate the time dimension from all staged events, before the fact table, instead of from plays.
    all_versions: store every distinct version of a new song or artist instead of one.
    unmatched: the placeholder song and artist id for plays that match no song; None stores nulls.
    strict: fail on an invalid record or event instead of quarantining it. Also fail on any string that exceeds
        its declared length and any song missing a title, artist name or duration.
    whole_song_files: read each song file as a single, possibly multiline, document.
    log_source: how log records are mapped to staging columns.
    """

    page: str | None = PLAY_PAGE
    time_from_log: bool = False
    all_versions: bool = False
    unmatched: str | None = UNMATCHED
    strict: bool = False
    whole_song_files: bool = False
    log_source: JsonSource = LOG_SOURCE


def full_load(
    warehouse: Warehouse,
    log_folder: str,
    song_folder: str,
    options: LoadOptions = LoadOptions(),
) -> RowsByTable:
    """Reset the warehouse and load it from the log and song JSON folders."""
    warehouse.reset()
    return load_folders(warehouse, log_folder, song_folder, options)


def load_folders(
    warehouse: Warehouse,
    log_folder: str,
    song_folder: str,
    options: LoadOptions = LoadOptions(),
) -> RowsByTable:
    """Stage the log and song JSON folders and load them incrementally, preserving existing warehouse data."""
    warehouse.create()
    log_records = read_records(warehouse.spark, log_folder)
    song_records = read_records(warehouse.spark, song_folder, options.whole_song_files)
    logs, songs = stage(
        warehouse,
        [(options.log_source, log_records), (SONG_SOURCE, song_records)],
        options.strict,
    )
    return load_star(warehouse, logs, songs, options)


@dropping_intermediates()
def load_star(
    warehouse: Warehouse,
    logs: DataFrame,
    songs: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> RowsByTable:
    """Load staged rows, committing users, songs, artists, songplays and time in that order.

    Independent tables are written concurrently; writes are not visible to readers until committed.
    """
    events = filter_user_events(logs, options.page)
    if options.strict:
        run_concurrently(
            warehouse.spark,
            partial(require_sound_logs, logs, options.page),
            partial(require_sound_songs, songs),
        )

    dimension_rows = commit_in_order(
        warehouse.spark,
        partial(draft_rejected_events, warehouse, events, [USERS, SONGPLAYS]),
        partial(draft_users, warehouse, events),
        partial(draft_songs, warehouse, songs, options.all_versions),
        partial(draft_artists, warehouse, songs, options.all_versions),
    )

    catalogue = warehouse.read(SONGS), warehouse.read(ARTISTS)
    fact_step = partial(
        draft_songplays, warehouse, events, *catalogue, options.unmatched
    )
    if options.time_from_log:
        # Events rejected from the fact table have already been quarantined.
        other_page_events = filter_user_events(logs).filter(
            ~F.col("page").eqNullSafe(options.page) if options.page else "false"
        )
        quarantine_step = partial(
            draft_rejected_events, warehouse, other_page_events, [TIME]
        )
        steps = [
            quarantine_step,
            partial(draft_time_from_events, warehouse, filter_user_events(logs)),
            fact_step,
        ]
    else:
        steps = [fact_step, partial(draft_time_from_plays, warehouse, events)]
    return commit_in_order(warehouse.spark, *steps) | dimension_rows


def load_users(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Load only the users dimension from the staged plays, and return the full table."""
    plays = filter_play_events(logs)
    written_rows = commit_in_order(
        warehouse.spark,
        partial(draft_rejected_events, warehouse, plays, [USERS]),
        partial(draft_users, warehouse, plays),
    )
    return written_rows[USERS.name]


@dropping_intermediates()
def load_songplays(
    warehouse: Warehouse, logs: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Load only the fact table, matching against the given songs and artists, and return the inserted rows."""
    plays = filter_play_events(logs)
    written_rows = commit_in_order(
        warehouse.spark,
        partial(draft_rejected_events, warehouse, plays, [SONGPLAYS]),
        partial(draft_songplays, warehouse, plays, songs, artists),
    )
    return written_rows[SONGPLAYS.name]


def load_time_from_logs(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Load only the time dimension, using events from all pages, and return the inserted rows."""
    events = filter_user_events(logs)
    written_rows = commit_in_order(
        warehouse.spark,
        partial(draft_rejected_events, warehouse, events, [TIME]),
        partial(draft_time_from_events, warehouse, events),
    )
    return written_rows[TIME.name]


def iter_batches(*staged_dfs: DataFrame) -> Iterator[tuple[int, list[DataFrame]]]:
    """Yield each ``batch_no`` in ascending order, with every staged DataFrame filtered to that batch."""
    batch_numbers = (
        union_all(df.select("batch_no") for df in staged_dfs).distinct().collect()
    )
    for (batch_no,) in sorted(batch_numbers):
        yield batch_no, [df.filter(f"batch_no = {batch_no}") for df in staged_dfs]
