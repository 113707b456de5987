"""Edge cases in matching logged tracks to the song catalogue."""

import random

import pytest

from playmart.events import TRACK_COLUMNS
from playmart.matching import diagnosis
from playmart.matching.catalogue import SongMatcher
from playmart.matching.credits import NAME_COUNT_THRESHOLD
from playmart.matching.diagnosis import diagnose_unmatched_tracks, match_on_concat_key
from playmart.matching.recovery import match_misspelt_titles, match_tolerantly
from playmart.model import STAGING_LOGS
from playmart.operators import joins
from tests.support import (
    to_multiset,
    make_event,
    get_executed_plan,
    create_df,
    settings,
    table,
)


def catalogue(spark, songs, artists):
    return (
        table(
            spark,
            "song_id string, artist_id string, title string, duration double",
            songs,
        ),
        table(spark, "artist_id string, name string", artists),
    )


def plays(spark, tracks):
    return create_df(
        spark,
        STAGING_LOGS,
        [make_event(**dict(zip(TRACK_COLUMNS, track))) for track in tracks],
    )


@pytest.mark.parametrize("most_names", [NAME_COUNT_THRESHOLD, 3 * NAME_COUNT_THRESHOLD])
def test_ties_resolve_to_smallest_ids_regardless_of_artist_name_count(
    spark, most_names
):
    rng = random.Random(4)
    names = [f"name {n}" for n in range(30)]
    artists = [
        (f"A{n}", name)
        for n in range(6)
        for name in rng.sample(names, 4 if n else most_names)
    ]
    songs = [
        (
            f"S{rng.randrange(20)}",
            f"A{rng.randrange(7)}",
            rng.choice("abc"),
            rng.randint(1, 2),
        )
        for _ in range(40)
    ]
    tracks = [
        (song, artist, length)
        for song in ["a", "b", None]
        for artist in [*names, None]
        for length in [1, 2]
    ]

    def get_expected_ids(song, artist, length):
        candidates = [
            ids
            for *ids, title, duration in songs
            if (title, duration) == (song, length)
        ]
        return min(
            (ids for ids in candidates if (ids[1], artist) in artists),
            default=["None", "None"],
        )

    plays_df = plays(spark, tracks)
    result_df = SongMatcher(plays_df, *catalogue(spark, songs, artists)).with_ids(
        plays_df
    )
    assert to_multiset(result_df, *TRACK_COLUMNS, "song_id", "artist_id") == {
        (*track, *get_expected_ids(*track)): 1 for track in tracks
    }


@pytest.mark.parametrize(
    "limit, threshold, broadcast",
    [(400, "1", True), (300, "1", False), (400, "-1", False)],
)
def test_catalogue_is_broadcast_only_if_measured_size_is_within_limit(
    spark, monkeypatch, limit, threshold, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    catalogue_dfs = catalogue(
        spark,
        [("S1", "A1", "a", 1.5), ("S2", "A1", "b", 1.5)],
        [("A1", "c"), ("A1", "d")],
    )
    plays_df = plays(spark, [("b", "c", 1.5)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = SongMatcher(plays_df, *catalogue_dfs).with_ids(plays_df)
        assert (
            "BroadcastHashJoin [coalesce(song#" in get_executed_plan(result_df)
        ) == broadcast
    assert result_df.first().song_id == "S2"


def test_diagnosis_reports_reason_for_each_unmatched_track(spark):
    catalogue_dfs = catalogue(
        spark,
        [("S1", "A1", "Tune", 200.5), ("S2", "A2", None, None)],
        [("A1", "Band"), ("A2", "Untitled"), ("A3", "Songless")],
    )
    expected_reasons = {
        ("Tune", "Band", None): "incomplete",
        ("Tune", "Band", 201.0): "length_differs",
        ("Other", "Band", 200.5): "title_unknown",
        ("Tune", "Untitled", 200.5): "title_unknown",
        ("Tune", "Songless", 200.5): "artist_unknown",
        ("Tune", "band", 200.5): "artist_unknown",
    }
    unmatched_df = diagnose_unmatched_tracks(
        plays(spark, [("Tune", "Band", 200.5), *expected_reasons]), *catalogue_dfs
    )
    assert {row[:3]: row.reason for row in unmatched_df.collect()} == expected_reasons


@pytest.mark.parametrize("most_listed", [0, diagnosis.MOST_LISTED])
@pytest.mark.parametrize("other_names", [0, NAME_COUNT_THRESHOLD])
def test_concat_key_collision_is_flagged_as_false_match(
    spark, monkeypatch, other_names, most_listed
):
    monkeypatch.setattr(diagnosis, "MOST_LISTED", most_listed)
    catalogue_dfs = catalogue(
        spark,
        [("S1", "A1", "a", 21.5)],
        [("A1", name) for name in ["bc", *"defghijklm"[:other_names]]],
    )
    expected = {
        ("a", "bc", 21.5): ("S1", False),
        ("ab", "c", 21.5): ("S1", True),
        ("", "abc2", 1.5): ("S1", True),
        ("a", "bc0", 21.5): ("None", False),
        ("abc", None, 21.5): ("None", False),
    }
    actual = match_on_concat_key(plays(spark, expected), *catalogue_dfs).collect()
    assert {row[:3]: (row.song_id, row.false_match) for row in actual} == expected


def test_tolerant_match_selects_nearest_duration_within_one_second(spark):
    catalogue_dfs = catalogue(
        spark,
        [("S1", "A1", "Café", 200.0), ("S2", "A1", "café", 201.0)],
        [("A1", "The Band")],
    )
    tracks = [
        ("CAFÉ ", "the  band", length) for length in (198.9, 199.0, 200.5, 200.6)
    ] + [("Cafe", "The Band", 200.0)]
    result_df = match_tolerantly(plays(spark, tracks), *catalogue_dfs)
    assert sorted(to_multiset(result_df, "length", "song_id")) == [
        (199.0, "S1"),
        (200.5, "S1"),
        (200.6, "S2"),
    ]


def test_fuzzy_match_handles_typo_at_end_of_long_title(spark):
    prefix = "la " * 2_000
    catalogue_dfs = catalogue(
        spark, [("S1", "A1", f"{prefix}end", 200.0)], [("A1", "Band")]
    )
    result_df = match_misspelt_titles(
        plays(
            spark, [(f"{prefix}{suffix}", "Band", 200.5) for suffix in ("edn", "xyz")]
        ),
        *catalogue_dfs,
    )
    assert result_df.select("song", "edits", "song_id").collect() == [
        (f"{prefix}edn", 2, "S1")
    ]
