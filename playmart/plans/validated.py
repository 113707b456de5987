"""An initial load that enforces every declared constraint and uses concatenated ids in the fact table."""

from __future__ import annotations

import dataclasses
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import (
    CATALOGUE_RULES,
    PLAY_DEDUP_COLUMNS,
    REQUIRED_PLAY_COLUMNS,
    distinct_plays,
    filter_play_events,
    build_length_rules,
)
from playmart.matching.catalogue import SongMatcher
from playmart.model import (
    ARTISTS,
    EVENT_KEYS,
    REJECTED_EVENTS,
    SONG_KEYS,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    STAR_TABLES,
    TableSpec,
)
from playmart.operators.constraints import (
    ConstraintError,
    drop_null_keys,
    not_null,
    passing,
    find_duplicate_keys,
    require_no_violations,
    find_violations,
    in_range,
)
from playmart.operators.joins import null_safe_join, lookup
from playmart.operators.merge import filter_new_rows
from playmart.operators.ranking import add_row_numbers, min_row_per_key
from playmart.plans.dimensions import draft_artists, draft_songs, draft_time_from_events
from playmart.plans.songplays import CONCATENATED_ID, with_fact_columns
from playmart.plans.users import draft_users
from playmart.runtime import dropping_intermediates, materialize
from playmart.sources.tables import Draft, commit_in_order
from playmart.sources.warehouse import Warehouse

VALIDATED_SONGPLAYS = dataclasses.replace(
    SONGPLAYS, types={**SONGPLAYS.types, "songplay_id": "decimal(38,0)"}
)
REJECTED_SONGS = TableSpec(
    "rejected_songs", {"violations": "array<string>", **STAGING_SONGS.types}
)

# The last millisecond of the year 9999.
_MAX_TIMESTAMP_MS = 253_402_300_799_999
_PLAY_RULES = [
    *build_length_rules(STAGING_LOGS),
    *not_null(*REQUIRED_PLAY_COLUMNS),
    *in_range("ts", 0, _MAX_TIMESTAMP_MS),
]
_SONG_RULES = [*build_length_rules(STAGING_SONGS), *CATALOGUE_RULES]


@dropping_intermediates()
def load_validated(
    warehouse: Warehouse, logs: DataFrame, songs: DataFrame, strict: bool = False
) -> None:
    """Load the five empty star tables, in order, from staged rows that pass the length, NOT NULL and key constraints.

    Invalid rows are written untruncated to ``rejected_events`` and ``rejected_songs``. With ``strict``, any such row
    fails the load before a table is committed. Later loads cannot append to a fact table with concatenated ids.
    """
    if any(warehouse.table(spec).has_files for spec in STAR_TABLES):
        raise ConstraintError("a validated load needs empty star tables")
    play_events = filter_play_events(logs)
    song_records = drop_null_keys(songs, SONG_KEYS)
    valid_events = passing(play_events, _PLAY_RULES)
    valid_songs = passing(song_records, _SONG_RULES)
    plays = materialize(distinct_plays(valid_events))
    conflicting_plays = lookup(
        plays, find_duplicate_keys(plays, EVENT_KEYS), EVENT_KEYS, "left_semi"
    )
    rejected_plays = materialize(
        filter_new_rows(
            conflicting_plays, min_row_per_key(conflicting_plays, EVENT_KEYS)
        )
    )

    key_violations = null_safe_join(
        valid_events, rejected_plays, PLAY_DEDUP_COLUMNS, "left_semi"
    ).selectExpr("*", f"array('{'|'.join(EVENT_KEYS)}:not_unique') AS violations")
    invalid_events = (
        find_violations(play_events, _PLAY_RULES)
        .unionByName(key_violations)
        .withColumn("target", F.lit(SONGPLAYS.name))
    )
    invalid_songs = find_violations(song_records, _SONG_RULES)
    if strict:
        require_no_violations(invalid_songs, "a song breaks a constraint")
        require_no_violations(invalid_events, "an event breaks a constraint")

    with dropping_intermediates():
        commit_in_order(
            warehouse.spark,
            partial(
                warehouse.table(REJECTED_EVENTS).draft, invalid_events, replaces=True
            ),
            partial(
                warehouse.table(REJECTED_SONGS).draft, invalid_songs, replaces=True
            ),
            partial(draft_users, warehouse, valid_events),
            partial(draft_songs, warehouse, valid_songs),
            partial(draft_artists, warehouse, valid_songs),
        )
    with dropping_intermediates():
        commit_in_order(
            warehouse.spark,
            partial(_draft_fact, warehouse, filter_new_rows(plays, rejected_plays)),
            partial(draft_time_from_events, warehouse, plays),
        )


def _draft_fact(warehouse: Warehouse, plays: DataFrame) -> Draft:
    matched = SongMatcher(
        plays, warehouse.read(SONGS), warehouse.read(ARTISTS)
    ).with_ids(plays)
    projected = matched.select(*EVENT_KEYS, *REQUIRED_PLAY_COLUMNS, *SONG_KEYS)
    numbered = with_fact_columns(
        add_row_numbers(projected.orderBy("ts", "userid", "sessionid"), "row_no")
    )
    return warehouse.table(VALIDATED_SONGPLAYS).draft(
        numbered.selectExpr("*", CONCATENATED_ID)
    )
