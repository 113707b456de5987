"""Join keys that link a track's artist name to a song's artist id while limiting fan-out.

Expanding songs by artist name causes a row explosion for ids with many names. Expanding tracks by artist id
does the same for names with many ids. The ``credit`` join key picks the low fan-out option for each artist:
the name for artists with few names, and the id otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup
from playmart.runtime import materialize

NAME_COUNT_THRESHOLD = 8


def get_artist_names(artists: DataFrame) -> DataFrame:
    """Return the distinct (artist_id, name) pairs, excluding null names."""
    return artists.filter("name IS NOT NULL").select("artist_id", "name").distinct()


def find_artists_with_many_names(names: DataFrame) -> DataFrame:
    """Return artist ids above ``NAME_COUNT_THRESHOLD`` with their ``names`` count. Input rows must be distinct."""
    return (
        names.groupBy("artist_id")
        .agg(F.count("*").alias("names"))
        .filter(f"names > {NAME_COUNT_THRESHOLD}")
    )


class ArtistJoinKeys:
    """Join keys that a track and a song share if and only if the song's artist has the track's artist name."""

    def __init__(self, artists: DataFrame):
        names = get_artist_names(artists)
        join_key_sql = (
            "if(names IS NULL, 'name:' || name, 'id:' || artist_id) AS credit"
        )
        names_with_counts = lookup(
            names, find_artists_with_many_names(names), ["artist_id"]
        )
        self._credits = materialize(
            names_with_counts.selectExpr("artist_id", "name", join_key_sql)
        )

    def of_songs(self, songs: DataFrame) -> DataFrame:
        """Add the ``credit`` join key by ``artist_id``, returning one row per song and key."""
        return lookup(
            songs,
            self._credits.select("artist_id", "credit").distinct(),
            ["artist_id"],
            "inner",
        )

    def of_tracks(self, tracks: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``credit`` join key by ``name``, returning one row per track and key."""
        return lookup(
            tracks, self._credits.select("name", "credit").distinct(), ["name"], how
        )
