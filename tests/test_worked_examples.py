"""Tests for report and audit jobs using small synthetic datasets and hand-computed results."""

from collections import Counter
from datetime import date

import pytest

from playmart.functions.instants import DAY_MS, HOUR_MS
from playmart.jobs import JOBS
from tests.support import (
    MONDAY_MS,
    at,
    to_multiset,
    make_event,
    make_song_record,
    make_songplay,
    write_dataset,
)


@pytest.fixture
def result(spark, tmp_path):
    return lambda job_name, condition="true", **tables: to_multiset(
        JOBS[job_name](spark, write_dataset(tmp_path, **tables)).filter(condition)
    )


def november_date(day: int) -> date:
    return date(2020, 11, day)


def timestamp_at_offset(offset_ms: int):
    """Return the timestamp `offset_ms` milliseconds after the start of Monday, 9 November 2020."""
    return at(MONDAY_MS + offset_ms)


def make_songplay_at(offset_ms: int = 0, **overrides) -> dict:
    return make_songplay(start_time=timestamp_at_offset(offset_ms), **overrides)


def make_event_at(offset_ms: int = 0, **overrides) -> dict:
    return make_event(ts=MONDAY_MS + offset_ms, **overrides)


def test_top_songs(result):
    plays = [
        make_songplay_at(),
        make_songplay_at(level="paid"),
        make_songplay_at(user_id=2),
        make_songplay_at(song_id="S0"),
        make_songplay_at(song_id="None"),
    ]
    songs = [make_song_record(), make_song_record(title="Air")]
    artists = [{"artist_id": "A1", "name": "Band"}]
    assert result(
        "top_songs", dw_songplays=plays, dw_songs=songs, dw_artists=artists
    ) == Counter([("S1", 1, "Air", "Band", 3, 2, 1), ("S0", 2, None, None, 1, 1, 0)])


def test_weekly_artist_chart(result):
    day_artist_pairs = [
        (0, "A1"),
        (6, "A2"),
        (7, "A2"),
        (14, "A1"),
        (14, "A2"),
        (20, "A2"),
        (20, "None"),
    ]
    plays = [
        make_songplay_at(day * DAY_MS, artist_id=artist_id)
        for day, artist_id in day_artist_pairs
    ]
    assert result("weekly_artist_chart", dw_songplays=plays) == Counter(
        [
            (november_date(9), "A1", 1, None, 1, None, 1),
            (november_date(9), "A2", 2, None, 1, None, 1),
            (november_date(16), "A2", 1, None, 1, 2, 2),
            (november_date(23), "A2", 1, None, 2, 1, 3),
            (november_date(23), "A1", 2, None, 1, None, 2),
        ]
    )


def test_location_top_songs(result):
    location_song_pairs = [
        ("North", "S1"),
        ("North", "S2"),
        ("South", "S2"),
        ("South", "S3"),
        ("South", None),
    ]
    plays = [
        make_songplay_at(location=location, song_id=song_id)
        for location, song_id in location_song_pairs
    ]
    assert result(
        "location_top_songs", "location = 'North'", dw_songplays=plays
    ) == Counter([("North", "S1", 1, 1, 0.5, 2.0), ("North", "S2", 2, 1, 0.5, 1.0)])


def test_plays_by_weekday_hour(result):
    plays = [
        make_songplay_at(),
        make_songplay_at(user_id=2, level="paid"),
        make_songplay_at(1),
    ]
    time_rows = [{"start_time": timestamp_at_offset(0), "hour": 5}]
    assert result(
        "plays_by_weekday_hour", dw_songplays=plays, dw_time=time_rows
    ) == Counter([(-1, 5, 2, 1, 2, 2), (-1, -1, 1, 0, 1, 1)])


def test_audience_cube(result):
    plays = [
        make_songplay_at(),
        make_songplay_at(level="paid"),
        make_songplay_at(user_id=2, song_id="None"),
    ]
    users = [{"user_id": 1, "gender": "X"}]
    expected_cells = [
        ("free", "X", 0, 1, 1, 1),
        ("paid", "X", 0, 1, 1, 1),
        ("free", None, 0, 1, 1, 0),
        ("free", None, 1, 2, 2, 1),
        ("paid", None, 1, 1, 1, 1),
        (None, "X", 2, 2, 1, 1),
        (None, None, 2, 1, 1, 0),
        (None, None, 3, 3, 2, 1),
    ]
    assert result("audience_cube", dw_songplays=plays, dw_users=users) == Counter(
        (month, level, gender, grouping_id + month_grouping_bit, *counts)
        for month, month_grouping_bit in [("2020-11", 0), (None, 4)]
        for level, gender, grouping_id, *counts in expected_cells
    )


def test_user_listening_profile(result):
    plays = [
        make_songplay_at(),
        make_songplay_at(5),
        make_songplay_at(DAY_MS, session_id=11, song_id="None", artist_id="None"),
    ]
    tables = {
        "dw_users": [{"user_id": 1}, {"user_id": 2}],
        "dw_songs": [make_song_record(), make_song_record(duration=300.0)],
    }
    assert result("user_listening_profile", dw_songplays=plays, **tables) == Counter(
        [
            (
                1,
                3,
                2,
                2,
                timestamp_at_offset(0),
                timestamp_at_offset(DAY_MS),
                401.0,
                "A1",
            ),
            (2, 0, 0, 0, None, None, 0.0, None),
        ]
    )


def test_active_users_rolling(result):
    plays = [
        make_songplay_at(),
        make_songplay_at(),
        make_songplay_at(DAY_MS, user_id=2),
        make_songplay_at(8 * DAY_MS, user_id=3),
    ]
    inactive_day_rows = [(november_date(day), 0, 2, 2, 0) for day in range(11, 16)]
    assert result("active_users_rolling", dw_songplays=plays) == Counter(
        [
            (november_date(9), 1, 1, 1, 1),
            (november_date(10), 1, 2, 2, 1),
            *inactive_day_rows,
        ]
        + [(november_date(16), 0, 1, 2, 0), (november_date(17), 1, 1, 3, 1)]
    )


def test_cohort_retention(result):
    plays = [
        make_songplay_at(day * DAY_MS, user_id=user_id)
        for day, user_id in [(0, 1), (6, 2), (14, 1), (7, 3)]
    ]
    assert result("cohort_retention", dw_songplays=plays) == Counter(
        [
            (november_date(9), 0, 2, 2, 1.0),
            (november_date(9), 1, 2, 0, 0.0),
            (november_date(9), 2, 2, 1, 0.5),
        ]
        + [(november_date(16), 0, 1, 1, 1.0), (november_date(16), 1, 1, 0, 0.0)]
    )


def test_session_summary(result):
    logs = [
        make_event_at(page="Home"),
        make_event_at(),
        make_event_at(),
        make_event_at(10),
        make_event_at(3 * HOUR_MS, page="Logout"),
        make_event_at(userid=2),
    ]
    assert result("session_summary", staging_logs=logs) == Counter(
        [
            (
                1,
                10,
                timestamp_at_offset(0),
                timestamp_at_offset(3 * HOUR_MS),
                4,
                2,
                "Home",
                "Logout",
                3 * HOUR_MS - 10,
            ),
            (
                2,
                10,
                timestamp_at_offset(0),
                timestamp_at_offset(0),
                1,
                1,
                "NextSong",
                "NextSong",
                0,
            ),
        ]
    )


def test_user_level_history(result):
    levels = [
        (0, "free"),
        (5, "free"),
        (DAY_MS, "free"),
        (DAY_MS, "paid"),
        (DAY_MS + 1, "Paid"),
        (2 * DAY_MS, "free"),
    ]
    assert result(
        "user_level_history",
        staging_logs=[
            make_event_at(offset_ms, level=level) for offset_ms, level in levels
        ],
    ) == Counter(
        [
            (1, 1, "free", timestamp_at_offset(0), timestamp_at_offset(DAY_MS), 2),
            (
                1,
                2,
                "paid",
                timestamp_at_offset(DAY_MS),
                timestamp_at_offset(2 * DAY_MS),
                1,
            ),
            (1, 3, "free", timestamp_at_offset(2 * DAY_MS), None, 1),
        ]
    )


def test_upgrade_funnel(result):
    step_hours_by_user = {1: (0, 1, 3), 2: (0, 2, 1), 3: (0, 0, 5), 4: (2, 3, 8)}
    logs = [
        make_event_at(hour * HOUR_MS, userid=user_id, page=page)
        for user_id, step_hours in step_hours_by_user.items()
        for hour, page in zip(step_hours, ["NextSong", "Upgrade", "SubmitUpgrade"])
    ]
    logs.append(make_event_at(userid=5, level="paid"))
    assert result("upgrade_funnel", staging_logs=logs) == {
        (november_date(9), 4, 3, 2, 4.5): 1
    }


def test_song_transitions(result):
    plays = [
        make_songplay_at(hour * HOUR_MS, song_id=song_id)
        for hour, song_id in enumerate(["S1", "S1", "S2", "None", "S1"])
    ]
    assert result("song_transitions", dw_songplays=plays) == Counter(
        [("S1", "S1", 1, 1, 0.5), ("S1", "S2", 1, 1, 0.5)]
    )


def test_peak_concurrent_plays(result, caplog):
    offset_length_pairs = [
        (-1_000, 2.5),
        (0, 1.0),
        (1_000, 5.0),
        (1_500, 1.0),
        (2_000, 1.0),
    ]
    logs = [
        *(
            make_event_at(offset_ms, length=length)
            for offset_ms, length in offset_length_pairs
        ),
        make_event(ts=2**63 - 1),
    ]
    assert result("peak_concurrent_plays", staging_logs=logs) == Counter(
        [
            (november_date(8), 1, 1, timestamp_at_offset(-1_000)),
            (november_date(9), 4, 3, timestamp_at_offset(1_500)),
        ]
    )
    assert "1 plays lie beyond" in caplog.text


def test_log_schema_drift(result):
    lines = [
        ("b", '{"ts": 1, "extra": null}'),
        ("a", '{"ts": "1"}'),
        ("c", '{"ts": 2.5}'),
        ("c", "{}"),
        ("a", "[1]"),
    ]
    log_lines = [
        {"path": path, "line_no": line_no, "line": line}
        for line_no, (path, line) in enumerate(lines)
    ]
    assert result(
        "log_schema_drift", "json_key IN ('ts', 'extra', 'page')", log_lines=log_lines
    ) == Counter(
        [
            ("ts", "number", True, 2, 2, "b"),
            ("ts", "string", True, 1, 1, "a"),
            ("ts", "missing", True, 1, 1, "c"),
            ("extra", "null", False, 1, 1, "b"),
            ("page", "missing", True, 4, 3, "a"),
        ]
    )


def test_load_reconciliation(result):
    logs = [
        make_event_at(userid=None),
        make_event_at(page="Home"),
        make_event_at(location=None),
        make_event_at(),
        make_event_at(sessionid=11),
        make_event_at(1),
    ]
    assert result(
        "load_reconciliation",
        staging_logs=[*logs, make_event(ts=None)],
        dw_songplays=[make_songplay_at()],
    ) == Counter([(november_date(9), 6, 1, 1, 1, 1, 1, 1), (None, 1, 1, 0, 0, 0, 0, 0)])


def test_duplicate_plays(result):
    logs = [
        make_event_at(),
        make_event_at(),
        make_event_at(sessionid=9, batch_no=3),
        make_event_at(song="Other"),
    ]
    assert result("duplicate_plays", staging_logs=logs) == {
        (timestamp_at_offset(0), 1, "free", "Tune", "Band", 3, 2, 9, 1, 3): 1
    }


def test_late_arrivals(result):
    logs = [
        make_event_at(),
        *(
            make_event_at(offset_ms, batch_no=2)
            for offset_ms in (0, -1, -7 * DAY_MS, -8 * DAY_MS)
        ),
        make_event(ts=None, batch_no=2),
    ]
    assert result("late_arrivals", staging_logs=logs) == Counter(
        [
            (1, 1, None, 0, 0, 0, None),
            (2, 4, timestamp_at_offset(0), 3, 1, 3, 8 * DAY_MS),
        ]
    )


def test_lost_events(result):
    session_item_pairs = [
        (10, "2"),
        (10, "2"),
        (10, "3"),
        (10, "7"),
        (11, "0"),
        (11, "1"),
        (12, None),
    ]
    logs = [
        make_event_at(sessionid=session_id, iteminsession=item)
        for session_id, item in session_item_pairs
    ]
    assert result("lost_events", staging_logs=logs) == {(november_date(9), 3, 1, 3): 1}


def test_ignored_changes(result):
    records = [
        make_song_record(),
        make_song_record(year=None, batch_no=3),
        make_song_record(year=None, artist_name="B", batch_no=2),
    ]
    tables = {
        "staging_songs": records,
        "dw_songs": records[:1],
        "dw_artists": [{"artist_id": "A1", "name": "Band"}],
    }
    assert result("songs_ignored_changes", **tables) == {
        ("S1", "Tune", "A1", None, 200.5, 2, 1): 1
    }
    assert result("artists_ignored_changes", **tables) == {
        ("A1", "B", None, None, None, 2, 1): 1
    }


def test_staging_profile(result):
    logs = [make_event_at(level=level) for level in ("free", "free", "Free", "", None)]
    profile = result("staging_profile", "column_name = 'level'", staging_logs=logs)
    assert profile == {("staging_logs", "level", 5, 1, 3, 2): 1}
