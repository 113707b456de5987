"""Warehouse table definitions: two staging tables, one fact table and four dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"
# Sentinel song and artist id in the fact table for plays that match no catalogue song.
UNMATCHED = "None"
# Maximum lengths of text columns in UTF-8 bytes.
DEFAULT_TEXT_BYTES = 256
TEXT_BYTES = {"gender": 1, "level": 4}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and storage layout.

    name: the table's directory name in the warehouse.
    types: column names mapped to Spark SQL types.
    key: the primary key, also the sort order in which loads write rows.
    unique: other columns that together form a unique key.
    timed_by: the timestamp or epoch-millisecond column used for time-range reads.
    daily: whether to partition by the day of ``timed_by``, so that reads can prune other days.
    hashed_by: the columns used to hash-partition rows into directories, for point lookups.
    partition_by: the partition columns, with one directory per value.
    compression: the Parquet codec, if different from the session default.

    Parquet does not enforce keys; the checks in :mod:`playmart.quality` report violations.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    timed_by: str | None = None
    daily: bool = False
    hashed_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def combinations(self, name: str, *columns: str) -> TableSpec:
        """Return the spec for a derived table that holds the distinct value combinations of ``columns``."""
        types = {column: self.types[column] for column in columns}
        time_column = self.timed_by if self.timed_by in columns else None
        return TableSpec(
            name, types, key=columns, timed_by=time_column, daily=bool(time_column)
        )


STAGING_LOGS = TableSpec(
    "staging_logs",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "string",
        "lastname": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "sessionid": "bigint",
        "song": "string",
        "status": "string",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    },
    timed_by="ts",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_location": "string",
        "artist_longitude": "double",
        "artist_name": "string",
        "duration": "double",
        "num_songs": "int",
        "song_id": "string",
        "title": "string",
        "year": "int",
    },
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key=("songplay_id",),
    unique=("start_time", "user_id", "session_id"),
    timed_by="start_time",
    daily=True,
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("artist_id",),
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=("start_time",),
    timed_by="start_time",
    daily=True,
)

# Each listener's latest play across all loads, so that late-arriving data cannot restore a stale subscription level.
LATEST_PLAYS = TableSpec(
    "latest_plays", {**USERS.types, "ts": "bigint"}, key=("user_id",)
)

# Source records that could not be parsed. Files are read in parallel splits, which don't track line numbers,
# so line_no is populated only for records that already have one.
REJECTED_RECORDS = TableSpec(
    "rejected_records",
    {
        "source": "string",
        "path": "string",
        "line_no": "bigint",
        "reason": "string",
        "bad_key": "string",
        "raw_text": "string",
    },
)

# Staged events that violate a constraint of the star schema table named in ``target``.
REJECTED_EVENTS = TableSpec(
    "rejected_events",
    {"target": "string", "violations": "array<string>", **STAGING_LOGS.types},
    timed_by="ts",
)

STAGING_TABLES = (STAGING_LOGS, STAGING_SONGS)
# In load order: plays are matched against songs and artists, and the time dimension is derived from the plays.
STAR_TABLES = (USERS, SONGS, ARTISTS, SONGPLAYS, TIME)
# The fact table's foreign key to each dimension has the same name as that dimension's primary key.
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
DECLARED_TABLES = STAGING_TABLES + STAR_TABLES
LOAD_STATE_TABLES = (LATEST_PLAYS, REJECTED_RECORDS, REJECTED_EVENTS)

# Staged rows with a null in any of these columns are deleted.
EVENT_KEYS = ("userid", "sessionid", "ts")
SONG_KEYS = ("song_id", "artist_id")
