"""Diagnose plays with no exact match, and false matches caused by an undelimited concatenated key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import TRACK_COLUMNS
from playmart.functions.text import concat_key, format_plain_decimal
from playmart.matching.catalogue import min_id_pair
from playmart.matching.credits import ArtistJoinKeys, get_artist_names
from playmart.model import SONG_KEYS, UNMATCHED
from playmart.operators.constraints import drop_null_keys
from playmart.operators.joins import lookup
from playmart.runtime import materialize_with_metric

# Songs are expanded to one row per artist name unless the artist's song and name counts both exceed this limit.
MOST_LISTED = 64


def diagnose_unmatched_tracks(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return each unmatched track with a ``reason`` and counts of distinct ``plays`` and ``listeners``.

    The reason is ``incomplete`` if any track column is null. Otherwise it identifies where matching failed:
    ``length_differs``, ``title_unknown`` for that artist, or ``artist_unknown`` if no song has that artist name.
    """
    per_listener = plays.groupBy(*TRACK_COLUMNS, "userid").agg(
        F.count_distinct("ts").alias("plays")
    )
    tracks = per_listener.groupBy(*TRACK_COLUMNS).agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners")
    )

    join_keys = ArtistJoinKeys(
        lookup(
            artists, songs.select("artist_id").distinct(), ["artist_id"], "left_semi"
        )
    )
    recordings = join_keys.of_songs(songs).selectExpr(
        "credit", "title AS song", "duration AS length"
    )
    titles = recordings.selectExpr("credit", "song", "true AS title_found").distinct()
    lengths = recordings.selectExpr("*", "true AS length_found").distinct()
    keyed_tracks = join_keys.of_tracks(tracks.selectExpr("*", "artist AS name"), "left")
    joined = lookup(
        lookup(keyed_tracks, titles, ["credit", "song"]),
        lengths,
        ["credit", "song", "length"],
    )

    reason_sql = """
        CASE
            WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'incomplete'
            WHEN count(length_found) > 0 THEN NULL
            WHEN count(title_found) > 0 THEN 'length_differs'
            WHEN count(credit) > 0 THEN 'title_unknown'
            ELSE 'artist_unknown'
        END AS reason"""
    diagnoses = joined.groupBy(*tracks.columns).agg(F.expr(reason_sql))
    return diagnoses.filter("reason IS NOT NULL").select(
        *TRACK_COLUMNS, "reason", "plays", "listeners"
    )


def match_on_concat_key(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return each track with its ``log_rows`` count and the ids matched on an undelimited concatenated key.

    Keys can collide: song "ab" by "c" has the same key as song "a" by "bc". ``false_match`` flags tracks
    that match only because of a collision.
    """
    tracks = (
        plays.groupBy(*TRACK_COLUMNS)
        .agg(F.count("*").alias("log_rows"))
        .withColumn("key", concat_key(*TRACK_COLUMNS))
    )
    # Equal keys have equal fields if the field lengths also match.
    lengths_sql = "array(length(song), length(artist))"
    entries = _find_catalogue_entries(tracks.select("key"), songs, artists).groupBy(
        concat_key(*TRACK_COLUMNS).alias("key")
    )
    joined = lookup(
        tracks,
        entries.agg(min_id_pair(), F.expr(f"collect_set({lengths_sql}) AS cuts")),
        ["key"],
    )
    false_match_sql = (
        f"ids IS NOT NULL AND NOT array_contains(cuts, {lengths_sql}) AS false_match"
    )
    return joined.selectExpr(
        *TRACK_COLUMNS, "log_rows", "ids.*", false_match_sql
    ).fillna(UNMATCHED, list(SONG_KEYS))


def _find_catalogue_entries(
    keys: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return a superset of the (song, artist, length, song_id, artist_id) rows whose concatenated key is in ``keys``."""
    names = get_artist_names(artists).withColumnRenamed("name", "artist")
    recordings = drop_null_keys(
        songs.selectExpr("title AS song", "duration AS length", *SONG_KEYS),
        ["song", "length"],
    )
    over_limit = [
        df.groupBy("artist_id").count().filter(f"count > {MOST_LISTED}")
        for df in (names, recordings)
    ]
    skewed_ids, num_skewed = materialize_with_metric(
        over_limit[0].join(over_limit[1], "artist_id", "left_semi"), "count(*)"
    )
    if not num_skewed:
        return lookup(recordings, names, ["artist_id"], "inner")

    regular, skewed = (
        lookup(recordings, skewed_ids, ["artist_id"], how)
        for how in ("left_anti", "left_semi")
    )
    formatted = skewed.withColumn("number", format_plain_decimal("length"))
    joined = lookup(
        _split_concat_keys(keys, formatted),
        formatted.distinct(),
        ["song", "number"],
        "inner",
    ).drop("number")
    skewed_entries = lookup(joined, names, ["artist_id", "artist"], "left_semi")
    return lookup(regular, names, ["artist_id"], "inner").unionByName(skewed_entries)


def _split_concat_keys(keys: DataFrame, recordings: DataFrame) -> DataFrame:
    """Split each key into (song, artist, number) using the field lengths of recordings with the same decimal suffix."""
    field_lengths = recordings.selectExpr(
        "substring_index(number, '.', -1) AS decimals",
        "length(song) AS letters",
        "length(number) AS digits",
    )
    suffixes = keys.selectExpr("key", "substring_index(key, '.', -1) AS decimals")
    splits = lookup(suffixes, field_lengths.distinct(), ["decimals"], "inner").filter(
        "letters + digits <= length(key)"
    )
    artist_sql = "substring(key, letters + 1, length(key) - letters - digits)"
    return splits.selectExpr(
        "left(key, letters) AS song",
        f"{artist_sql} AS artist",
        "right(key, digits) AS number",
    )
