"""Micro-batch handlers for streaming loads: the full star schema, staging, the fact table, user levels and late matches."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame

from playmart.events import (
    PLAY_DEDUP_COLUMNS,
    PLAY_RULES,
    TRACK_COLUMNS,
    filter_play_events,
    filter_user_events,
)
from playmart.functions.instants import epoch_ms_to_timestamp
from playmart.matching.catalogue import SongMatcher, extract_staged_tracks
from playmart.model import (
    ARTISTS,
    LATEST_PLAYS,
    REJECTED_EVENTS,
    REJECTED_RECORDS,
    SONG_KEYS,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playmart.operators.constraints import (
    drop_null_keys,
    passing,
    require_no_violations,
)
from playmart.operators.joins import lookup
from playmart.operators.merge import filter_new_keys
from playmart.operators.pruning import TimeRanges
from playmart.plans.dimensions import draft_artists, draft_songs, draft_time
from playmart.plans.load import LoadOptions, load_star
from playmart.plans.quarantine import (
    rejected_events,
    require_sound_logs,
    require_sound_songs,
)
from playmart.plans.songplays import (
    draft_plays_with_ids,
    get_max_songplay_id,
    with_fact_columns,
)
from playmart.plans.staging import draft_staging, stage
from playmart.plans.users import RECENCY_ORDER, latest_plays
from playmart.runtime import materialize, run_concurrently
from playmart.sources.json_records import SONG_SOURCE, JsonSource
from playmart.sources.tables import Draft, commit_in_order
from playmart.sources.warehouse import Warehouse
from playmart.streaming.epochs import Epoch
from playmart.streaming.state import ChangeLog, SeenRowsStore

# The fact table doesn't store the logged track, so it can't tell a duplicate from another song at the same timestamp.
LOADED_PLAYS = STAGING_LOGS.combinations(
    "loaded_plays", *PLAY_DEDUP_COLUMNS, "sessionid"
)
# Fact table metadata key for the id ranges assigned by the stream. The deduplication state covers only those plays.
_STREAMED_IDS_NOTE = "streamed_ids"
USER_LEVELS = TableSpec(
    "user_levels",
    {**LATEST_PLAYS.types, "level_time": "timestamp_ntz"},
    key=USERS.key,
    hashed_by=USERS.key,
)

PLAYED_TRACKS = TableSpec(
    "played_tracks",
    {
        column: STAGING_LOGS.types[column]
        for column in (*TRACK_COLUMNS, "ts", "userid", "sessionid")
    },
    key=TRACK_COLUMNS,
    hashed_by=TRACK_COLUMNS,
)
CATALOGUED_TRACKS = TableSpec(
    "catalogued_tracks",
    {
        "song": "string",
        "artist": "string",
        "length": "double",
        "song_id": "string",
        "artist_id": "string",
    },
    key=(*TRACK_COLUMNS, *SONG_KEYS),
    hashed_by=TRACK_COLUMNS,
)
PLAY_MATCHES = TableSpec(
    "play_matches",
    {
        "ts": "bigint",
        **{
            column: SONGPLAYS.types[column]
            for column in (*SONGPLAYS.unique, *SONG_KEYS)
        },
    },
    key=(*SONGPLAYS.unique, *SONG_KEYS),
    timed_by="ts",
    daily=True,
)


def filter_by_source(source: JsonSource, records: DataFrame) -> DataFrame:
    """Return the raw records whose ``source`` column matches the given source, without that column."""
    return records.filter(f"source = '{source.name}'").drop("source")


def load_new_files(
    warehouse: Warehouse,
    records: DataFrame,
    epoch: Epoch,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Run the full batch pipeline on only the files that have landed since the previous load.

    The load is idempotent, so the epoch doesn't need to be recorded.
    """
    warehouse.create()
    source_records = [
        (source, filter_by_source(source, records))
        for source in (options.log_source, SONG_SOURCE)
    ]
    load_star(warehouse, *stage(warehouse, source_records, options.strict), options)


def logs_and_songs(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Union the typed log and song streams for :func:`keep_star_current`."""
    return logs.unionByName(drop_null_keys(songs, SONG_KEYS), allowMissingColumns=True)


def keep_star_current(
    warehouse: Warehouse,
    rows: DataFrame,
    epoch: Epoch,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Update all five star schema tables so that users and plays don't depend on micro-batch boundaries.

    User attributes come from each user's latest play. Plays are loaded by :func:`load_plays`.
    """
    logs = rows.filter("song_id IS NULL").select(*STAGING_LOGS.columns)
    songs = rows.filter("song_id IS NOT NULL").select(*STAGING_SONGS.columns)
    if options.strict:
        require_sound_logs(logs, options.page)
        require_sound_songs(songs)
    plays = filter_user_events(logs, options.page)
    latest_plays_table = warehouse.table(LATEST_PLAYS)

    def draft_latest_users() -> Draft:
        _quarantine_rejected_plays(warehouse, plays, USERS, epoch)
        latest = latest_plays_table.replace(
            latest_plays(plays, latest_plays_table.read())
        )
        return warehouse.table(USERS).draft(latest.orderBy(*USERS.key), replaces=True)

    commit_in_order(
        warehouse.spark,
        draft_latest_users,
        lambda: draft_songs(warehouse, songs, options.all_versions),
        lambda: draft_artists(warehouse, songs, options.all_versions),
    )
    load_plays(warehouse, logs, epoch, dataclasses.replace(options, strict=False))


def stage_log_records(
    warehouse: Warehouse,
    records: DataFrame,
    epoch: Epoch,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Append parseable log records to ``staging_logs`` and malformed ones to ``rejected_records``."""
    tables = warehouse.table(STAGING_LOGS), warehouse.table(REJECTED_RECORDS)
    staged, rejected = draft_staging(
        options.log_source, records, *tables, replaces=False
    )
    if options.strict:
        require_no_violations(rejected.read(), "a record cannot be read")
    epoch.commit_once(rejected.table, lambda: rejected)
    epoch.commit_once(staged.table, lambda: staged)


def load_plays(
    warehouse: Warehouse,
    logs: DataFrame,
    epoch: Epoch,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Append previously unseen plays to the fact table and their timestamps to the time dimension.

    Plays are matched against the currently stored songs and artists. Unlike a batch load, this keeps
    duplicates with different session ids, because arrival order must not affect the result. A play is skipped
    if another load already stored the same time, user and session, before or between micro-batches.
    """
    if options.strict:
        require_sound_logs(logs, options.page)
    plays = filter_user_events(logs, options.page)
    fact = warehouse.table(SONGPLAYS)
    time_dim = warehouse.table(TIME)
    time_ranges = TimeRanges.of(plays, "ts")
    unseen_plays, matcher, max_id, _ = run_concurrently(
        warehouse.spark,
        lambda: SeenRowsStore(warehouse, LOADED_PLAYS).first_seen(
            epoch, passing(plays, PLAY_RULES), time_ranges
        ),
        lambda: SongMatcher(plays, warehouse.read(SONGS), warehouse.read(ARTISTS)),
        lambda: get_max_songplay_id(fact),
        lambda: _quarantine_rejected_plays(warehouse, plays, SONGPLAYS, epoch),
    )
    new_plays, streamed_id_ranges = with_fact_columns(
        unseen_plays
    ), fact.head.notes.get(_STREAMED_IDS_NOTE, [])
    is_streamed = " OR ".join(
        f"songplay_id >= {first} AND songplay_id <= {last}"
        for first, last in streamed_id_ranges
    )
    non_streamed_plays = fact.read(time_ranges).filter(
        f"NOT ({is_streamed or 'false'})"
    )
    if not non_streamed_plays.isEmpty():
        new_plays = filter_new_keys(new_plays, non_streamed_plays, SONGPLAYS.unique)

    def draft_plays() -> Draft:
        draft = draft_plays_with_ids(
            fact, matcher.with_ids(new_plays, options.unmatched), max_id
        )
        return draft.noting(
            _STREAMED_IDS_NOTE,
            _append_range(
                streamed_id_ranges, (max_id or 0) + 1, draft.greatest_key or 0
            ),
        )

    run_concurrently(
        warehouse.spark,
        lambda: epoch.commit_once(fact, draft_plays),
        lambda: epoch.commit_once(
            time_dim, lambda: draft_time(time_dim, new_plays, time_ranges)
        ),
    )


def track_user_levels(warehouse: Warehouse, logs: DataFrame, epoch: Epoch) -> None:
    """Upsert into ``user_levels`` each user whose latest play in the batch is newer than the stored one."""
    plays = filter_play_events(logs)
    user_levels = ChangeLog(warehouse, USER_LEVELS)
    recency = f"struct({', '.join(RECENCY_ORDER)})"

    def apply_changes() -> None:
        latest = materialize(latest_plays(plays))
        stored = user_levels.read_beside(latest).selectExpr(
            "user_id", f"{recency} AS stored"
        )
        changes = latest.join(stored, "user_id", "left").filter(
            f"stored IS NULL OR {recency} > stored"
        )
        user_levels.apply(
            epoch, changes.withColumn("level_time", epoch_ms_to_timestamp("ts"))
        )

    run_concurrently(
        warehouse.spark,
        apply_changes,
        lambda: _quarantine_rejected_plays(warehouse, plays, USERS, epoch),
    )


def current_levels(warehouse: Warehouse) -> DataFrame:
    """Return each user as of their latest play, with that play's timestamp as ``level_time``."""
    return ChangeLog(warehouse, USER_LEVELS).read().drop("ts")


def plays_and_songs(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Union plays and songs with non-null track columns for :func:`match_late_songs`. Only songs have a song_id."""
    plays = filter_play_events(logs).select(*PLAYED_TRACKS.columns)
    return drop_null_keys(
        plays.unionByName(extract_staged_tracks(songs), allowMissingColumns=True),
        TRACK_COLUMNS,
    )


def match_late_songs(warehouse: Warehouse, tracks: DataFrame, epoch: Epoch) -> None:
    """Join plays and songs across micro-batches, in either arrival order, and append new pairs to ``play_matches``."""
    play_table = warehouse.table(PLAYED_TRACKS)
    song_store = SeenRowsStore(warehouse, CATALOGUED_TRACKS)
    plays = tracks.filter("song_id IS NULL")
    songs = tracks.filter("song_id IS NOT NULL")
    existing_plays = play_table.read_beside(songs)
    new_plays, new_songs = run_concurrently(
        warehouse.spark,
        lambda: epoch.commit_once(
            play_table,
            lambda: play_table.draft(play_table.gathered(plays)),
            lambda df: df.distinct(),
        ),
        lambda: song_store.first_seen(epoch, songs),
    )
    new_play_matches = lookup(
        new_plays, song_store.table.read_beside(new_plays), TRACK_COLUMNS, "inner"
    )
    new_song_matches = lookup(existing_plays, new_songs, TRACK_COLUMNS, "inner")
    # A match may already be stored: plays can be duplicated, and two tracks logged for one play can match the same song.
    matches = materialize(
        with_fact_columns(new_play_matches.unionByName(new_song_matches)).select(
            *PLAY_MATCHES.columns
        )
    )
    SeenRowsStore(warehouse, PLAY_MATCHES).first_seen(epoch, matches)


def rejects_of(target: TableSpec) -> TableSpec:
    """Return the streaming quarantine spec for a star schema table. Each has its own, as tables are single-writer."""
    return dataclasses.replace(REJECTED_EVENTS, name=f"rejected_stream_{target.name}")


def _append_range(ranges: list[list[int]], first: int, last: int) -> list[list[int]]:
    """Return ``ranges`` with an inclusive range appended, merging it into the last range if they are adjacent."""
    if first > last:
        return ranges
    if ranges and ranges[-1][1] + 1 == first:
        return [*ranges[:-1], [ranges[-1][0], last]]
    return [*ranges, [first, last]]


def _quarantine_rejected_plays(
    warehouse: Warehouse, plays: DataFrame, target: TableSpec, epoch: Epoch
) -> None:
    table = warehouse.table(rejects_of(target))
    epoch.commit_once(table, lambda: table.draft(rejected_events(plays, [target])))
