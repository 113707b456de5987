"""Fuzzy matching for tracks that have no exact match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import TRACK_COLUMNS
from playmart.functions.text import normalize_text
from playmart.matching.catalogue import min_id_pair, find_unmatched_tracks
from playmart.matching.credits import ArtistJoinKeys
from playmart.operators.constraints import drop_null_keys
from playmart.operators.fuzzy import (
    explode_nearby_bands,
    join_nearest_neighbours,
    assign_band,
    join_within_edit_distance,
)
from playmart.runtime import materialize, run_concurrently

TOLERANCE_SECONDS = 1.0
MAX_EDITS = 2


def match_tolerantly(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    tolerance: float = TOLERANCE_SECONDS,
) -> DataFrame:
    """Find songs for unmatched tracks by normalized title and artist, with duration within ``tolerance``.

    Case, whitespace and Unicode form are normalized. Returns each recovered track with the ids of the song
    nearest in duration and its ``log_rows`` count.
    """
    join_keys, tracks = run_concurrently(
        plays.sparkSession,
        lambda: ArtistJoinKeys(artists.withColumn("name", normalize_text("name"))),
        lambda: _get_unmatched_play_tracks(plays, songs, artists),
    )
    probes = join_keys.of_tracks(
        tracks.withColumns(
            {"name": normalize_text("artist"), "title": normalize_text("song")}
        )
    )
    targets = join_keys.of_songs(
        _drop_incomplete_songs(songs).withColumn("title", normalize_text("title"))
    ).selectExpr(
        "credit", "title", "duration AS length", "struct(song_id, artist_id) AS payload"
    )
    neighbours = join_nearest_neighbours(
        probes, targets, ["credit", "title"], "length", tolerance
    )
    closest = neighbours.groupBy(*tracks.columns).agg(
        F.expr("min(struct(distance, payload)).payload AS ids")
    )
    return closest.selectExpr(*TRACK_COLUMNS, "ids.*", "log_rows")


def match_misspelt_titles(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    max_edits: int = MAX_EDITS,
    tolerance: float = TOLERANCE_SECONDS,
) -> DataFrame:
    """Find songs for unmatched tracks by artist, with title within ``max_edits`` and duration within ``tolerance``.

    Identical titles are excluded. Returns each recovered track with the edit distance (``edits``), ids and title
    of the closest song.
    """
    join_keys, tracks = run_concurrently(
        plays.sparkSession,
        lambda: ArtistJoinKeys(artists),
        lambda: _get_unmatched_play_tracks(plays, songs, artists),
    )
    probes = join_keys.of_tracks(tracks.selectExpr(*TRACK_COLUMNS, "artist AS name"))
    targets = (
        join_keys.of_songs(_drop_incomplete_songs(songs))
        .groupBy("credit", "title", "duration")
        .agg(min_id_pair())
    )
    candidate_pairs = join_within_edit_distance(
        probes.withColumn("band", assign_band("length", tolerance)),
        targets.withColumn("band", explode_nearby_bands("duration", tolerance)),
        ["credit", "band"],
        "song",
        "title",
        max_edits,
    )
    matches = candidate_pairs.filter(
        f"song <> title AND abs(duration - length) <= {tolerance}D"
    )
    closest = matches.groupBy(*TRACK_COLUMNS).agg(
        F.expr("min(struct(edits, ids.song_id, ids.artist_id, title)) AS best")
    )
    return closest.selectExpr(*TRACK_COLUMNS, "best.*")


def _get_unmatched_play_tracks(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    tracks = (
        drop_null_keys(plays, TRACK_COLUMNS)
        .groupBy(*TRACK_COLUMNS)
        .agg(F.count("*").alias("log_rows"))
    )
    return find_unmatched_tracks(materialize(tracks), songs, artists)


def _drop_incomplete_songs(songs: DataFrame) -> DataFrame:
    return drop_null_keys(songs, ["title", "duration"])
