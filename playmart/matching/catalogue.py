"""Exact matching of logged tracks to songs on title, artist name and duration.

A song can match on any name stored for its artist. If several songs match, the smallest
(song_id, artist_id) is selected, so the join never duplicates a play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.events import TRACK_COLUMNS, distinct_plays
from playmart.matching.credits import (
    NAME_COUNT_THRESHOLD,
    get_artist_names,
    find_artists_with_many_names,
)
from playmart.model import SONG_KEYS, UNMATCHED
from playmart.operators.constraints import drop_null_keys
from playmart.operators.joins import HotKeySalts, can_broadcast, lookup

# Size of a (song, artist, length, song_id, artist_id) row in Spark, excluding string data.
_ENTRY_BYTES = 80


def min_id_pair() -> Column:
    """Return an aggregate expression for the smallest (song_id, artist_id) in a group, aliased as ``ids``."""
    return F.min(F.struct(*SONG_KEYS)).alias("ids")


def candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Join each song to every row for its artist, adding the artist's ``name``."""
    return lookup(songs, artists.select("artist_id", "name"), ["artist_id"], "inner")


def extract_staged_tracks(staged_songs: DataFrame) -> DataFrame:
    """Return (song, artist, length, song_id, artist_id) for each staged song record that has both ids."""
    track_exprs = ("title AS song", "artist_name AS artist", "duration AS length")
    return drop_null_keys(staged_songs, SONG_KEYS).selectExpr(*track_exprs, *SONG_KEYS)


def build_catalogue(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row per (title, artist_name, duration) with its ids; ``id_pairs`` > 1 marks an ambiguous key."""
    distinct_songs = (
        drop_null_keys(songs, ["title", "duration"])
        .select(*SONG_KEYS, "title", "duration")
        .distinct()
    )
    grouped = candidates(distinct_songs, get_artist_names(artists)).groupBy(
        "title", "name", "duration"
    )
    return grouped.agg(min_id_pair(), F.count("*").alias("id_pairs")).selectExpr(
        "title", "name AS artist_name", "duration", "ids.*", "id_pairs"
    )


class SongMatcher:
    """Enrich plays with song and artist ids. ``tracks`` must contain the log rows those plays are derived from.

    The catalogue is broadcast if its estimated size is small enough. Otherwise a shuffle join is used, with
    hot keys salted to handle skew from popular tracks.
    """

    def __init__(self, tracks: DataFrame, songs: DataFrame, artists: DataFrame):
        self._matches, size_bound = _match_tracks_with_size(tracks, songs, artists)
        self._salts = (
            None
            if can_broadcast(tracks.sparkSession, size_bound)
            else HotKeySalts(tracks, TRACK_COLUMNS)
        )

    def with_ids(
        self, plays: DataFrame, default_id: str | None = UNMATCHED
    ) -> DataFrame:
        """Add song_id and artist_id, setting both to ``default_id`` for unmatched plays."""
        if self._salts is None:
            joined = lookup(plays, F.broadcast(self._matches), TRACK_COLUMNS)
        else:
            joined = self._salts.lookup(plays, self._matches)
        return _fill_unmatched_ids(joined, default_id)

    def distinct_with_ids(
        self, events: DataFrame, default_id: str | None = UNMATCHED
    ) -> DataFrame:
        """Deduplicate plays in ``events`` and add ids like :meth:`with_ids`, in one shuffle for any catalogue size."""
        if self._salts is None:
            return self.with_ids(distinct_plays(events), default_id)
        return _fill_unmatched_ids(
            self._salts.lookup_grouped(events, distinct_plays, self._matches),
            default_id,
        )


def match_tracks(tracks: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one (song, artist, length, song_id, artist_id) row per matched track; may include other catalogue rows."""
    return _match_tracks_with_size(tracks, songs, artists)[0]


def find_unmatched_tracks(
    tracks: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the rows of ``tracks`` that have no exact match."""
    return lookup(
        tracks, match_tracks(tracks, songs, artists), TRACK_COLUMNS, "left_anti"
    )


def _match_tracks_with_size(
    tracks: DataFrame, songs: DataFrame, artists: DataFrame
) -> tuple[DataFrame, float]:
    """Return the result of :func:`match_tracks` and an upper bound on its size in bytes.

    Songs are expanded to one row per artist name. A catch-all artist id can have many songs and many names,
    so to limit fan-out, the join for such ids starts from the tracks that have one of those names.
    """
    names = get_artist_names(artists).withColumnRenamed("name", "artist")
    recordings = drop_null_keys(
        songs.selectExpr("title AS song", "duration AS length", *SONG_KEYS),
        ["song", "length"],
    )
    max_name_count, catalogue_bytes = _estimate_catalogue_size(recordings, names)
    if max_name_count <= NAME_COUNT_THRESHOLD:
        return (
            _deduplicate_matches(lookup(recordings, names, ["artist_id"], "inner")),
            catalogue_bytes,
        )

    skewed_ids = find_artists_with_many_names(names)
    regular_names, skewed_names = (
        lookup(names, skewed_ids, ["artist_id"], how)
        for how in ("left_anti", "left_semi")
    )
    regular_entries = lookup(recordings, regular_names, ["artist_id"], "inner")
    skewed_tracks = lookup(
        tracks.select(*TRACK_COLUMNS).distinct(), skewed_names, ["artist"], "inner"
    )
    min_song_ids = recordings.groupBy("artist_id", "song", "length").agg(
        F.min("song_id").alias("song_id")
    )
    skewed_entries = lookup(
        skewed_tracks, min_song_ids, ["artist_id", "song", "length"], "inner"
    )
    return (
        _deduplicate_matches(regular_entries.unionByName(skewed_entries)),
        catalogue_bytes,
    )


def _fill_unmatched_ids(plays: DataFrame, default_id: str | None) -> DataFrame:
    return plays if default_id is None else plays.fillna(default_id, list(SONG_KEYS))


def _deduplicate_matches(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*TRACK_COLUMNS)
        .agg(min_id_pair())
        .selectExpr(*TRACK_COLUMNS, "ids.*")
    )


def _estimate_catalogue_size(
    recordings: DataFrame, names: DataFrame
) -> tuple[int, float]:
    """Return the maximum name count per artist and the estimated bytes of ``recordings`` joined to ``names``."""
    song_bytes_sql = (
        f"octet_length(song || song_id || artist_id) + {_ENTRY_BYTES}D AS song_bytes"
    )
    sizes = recordings.selectExpr("artist_id", song_bytes_sql).unionByName(
        names.selectExpr("artist_id", "double(octet_length(artist)) AS name_bytes"),
        allowMissingColumns=True,
    )
    artist_sizes = sizes.groupBy("artist_id").agg(
        F.count("name_bytes").alias("names"),
        F.expr(
            "count(name_bytes) * sum(song_bytes) + count(song_bytes) * sum(name_bytes) AS bytes"
        ),
    )
    return tuple(
        artist_sizes.selectExpr(
            "coalesce(max(names), 0)", "coalesce(sum(bytes), 0)"
        ).first()
    )
