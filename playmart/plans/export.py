"""Denormalize the fact table. Each join preserves exactly one row per play, regardless of the dimension's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.events import nullify_unmatched_id
from playmart.functions.instants import format_year_month
from playmart.model import ARTISTS, SONGS, TIME, USERS, TableSpec
from playmart.operators.joins import lookup
from playmart.operators.ranking import min_row_per_key
from playmart.sources.warehouse import Warehouse

WIDE_PLAYS = TableSpec(
    "wide_plays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "play_month": "string",
        "gender": "string",
        "user_level": "string",
        "title": "string",
        "release_year": "int",
        "duration": "double",
        "artist_name": "string",
        "artist_location": "string",
        "hour": "int",
        "week": "int",
        "weekday": "int",
    },
    partition_by=("play_month",),
)


def with_user(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's names, gender and current level (as ``user_level``)."""
    return lookup(plays, users.withColumnRenamed("level", "user_level"), USERS.key)


def with_song(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Add title, release_year and duration, deduplicating songs to the minimum row per key."""
    deduped_songs = min_row_per_key(songs, SONGS.key)
    return _join_dimension(
        plays, deduped_songs, "song_id", "title", "year AS release_year", "duration"
    )


def with_artist(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Add artist_name and artist_location, deduplicating artists to the minimum row per key."""
    deduped_artists = min_row_per_key(artists, ARTISTS.key)
    return _join_dimension(
        plays,
        deduped_artists,
        "artist_id",
        "name AS artist_name",
        "location AS artist_location",
    )


def with_calendar(plays: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add the calendar fields as stored in the time dimension."""
    return lookup(plays, time_dim, TIME.key)


def denormalize_plays(
    songplays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Join the plays to all four dimensions.

    The time dimension is about as large as the fact table and always needs a shuffle, so it is joined first, while
    rows are narrow. Its files are very small for their row count, so a merge hint stops Spark from broadcasting it.
    """
    plays_with_calendar = with_calendar(songplays, time_dim.hint("merge"))
    return with_artist(with_song(with_user(plays_with_calendar, users), songs), artists)


def export_by_month(warehouse: Warehouse, wide_plays: DataFrame) -> DataFrame:
    """Overwrite the ``wide_plays`` table, partitioned by month, and return the stored rows.

    Rebalancing evens out file sizes: it splits a large month across tasks and keeps a small one in a single task.
    """
    export_df = wide_plays.withColumn(
        "play_month", format_year_month("start_time")
    ).select(*WIDE_PLAYS.columns)
    return warehouse.table(WIDE_PLAYS).replace(
        export_df.hint("rebalance", "play_month")
    )


def _join_dimension(
    plays: DataFrame, dimension: DataFrame, join_key: str, *attribute_exprs: str
) -> DataFrame:
    """Look up dimension attributes by song or artist id.

    Unmatched plays share one id, which heavily skews the join. They are salted with their songplay_id, which
    matches no dimension row and distributes them evenly across partitions.
    """
    salted_plays = plays.selectExpr(
        "*",
        f"coalesce('id:' || {nullify_unmatched_id(join_key)}, string(songplay_id)) AS _key",
    )
    return lookup(
        salted_plays,
        dimension.selectExpr(f"'id:' || {join_key} AS _key", *attribute_exprs),
        ["_key"],
    ).drop("_key")
