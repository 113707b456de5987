"""Streams survive stops at any point, and late events correct what is stored."""

import gzip
import json
import os
import time
from collections import Counter
from pathlib import Path

import pytest

from playmart.functions.instants import DAY_MS, MINUTE_MS
from playmart.model import (
    REJECTED_RECORDS,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from playmart.plans.load import LoadOptions, load_star
from playmart.runtime import get_shared_folder
from playmart.sources import intake
from playmart.sources.json_records import stream_records
from playmart.sources.warehouse import Warehouse
from playmart.streaming import activity, epochs, live, loads
from playmart.streaming.epochs import Epoch, ProgressMismatch
from playmart.streaming.replay import REPLAY_BATCH_COUNT, replay_staged_batches
from playmart.streaming.state import ChangeLog, SeenRowsStore
from tests.support import (
    MONDAY_MS,
    at,
    to_multiset,
    make_event,
    create_df,
    make_log_line,
    make_song_record,
    run_with_commit_failures,
    make_songplay,
    table,
    values,
    write_files,
)

BATCHES = [
    [
        make_event(),
        make_event(ts=MONDAY_MS + 60 * MINUTE_MS, level="paid"),
        make_event(level="premium"),
    ],
    [
        make_event(),
        make_event(ts=MONDAY_MS + 30 * MINUTE_MS),
        make_event(ts=MONDAY_MS - 40 * DAY_MS, userid=2),
    ],
]

STEPS = {
    loads.load_plays: lambda store: map(
        store.read, [SONGPLAYS, TIME, loads.rejects_of(SONGPLAYS)]
    ),
    loads.track_user_levels: lambda store: [
        loads.current_levels(store),
        store.read(loads.rejects_of(USERS)),
    ],
    activity.count_hourly_plays: lambda store: [activity.hourly_plays(store)],
    activity.count_window_plays: lambda store: [activity.trending_songs(store)],
    activity.merge_visits: lambda store: [activity.current_visits(store)],
}


def run_micro_batches(warehouse, step, batches, first=0):
    for number, events in enumerate(batches, start=first):
        step(
            warehouse,
            create_df(warehouse.spark, STAGING_LOGS, events),
            Epoch("test", number),
        )


@pytest.fixture
def follow(spark, warehouse, tmp_path):
    """Lands some files and lets a live stream catch up."""
    write_files(tmp_path, {"songs/1.json": json.dumps(make_song_record())})

    def catch_up(name, files, progress="progress", batch_bytes=2**20, **options):
        write_files(tmp_path / "logs", files)
        landing = live.Landing(
            spark, str(tmp_path / "logs"), str(tmp_path / "songs"), batch_bytes
        )
        live.follow(
            name,
            landing,
            warehouse,
            str(tmp_path / progress),
            None,
            LoadOptions(**options),
        ).awaitTermination()

    return catch_up


@pytest.mark.parametrize("step", STEPS, ids=lambda step: step.__name__)
def test_a_batch_that_is_stopped_and_repeated_counts_once(
    spark, warehouse, tmp_path, step
):
    def end_state(store):
        return [Counter(map(repr, rows.collect())) for rows in STEPS[step](store)]

    unbroken = Warehouse(spark, str(tmp_path / "unbroken"))
    run_micro_batches(unbroken, step, BATCHES)

    run_micro_batches(warehouse, step, BATCHES[:1])
    run_micro_batches(warehouse, step, BATCHES[:1])
    run_with_commit_failures(
        lambda: run_micro_batches(warehouse, step, BATCHES[1:], first=1)
    )

    assert all(end_state(unbroken))
    assert end_state(warehouse) == end_state(unbroken)


def test_a_failed_query_resumes_from_its_progress(spark, warehouse, tmp_path):
    landing = tmp_path / "landing"
    (landing / "deep").mkdir(parents=True)

    def catch_up():
        stream = stream_records(spark, str(landing))
        epochs.start(
            stream, loads.stage_log_records, warehouse, str(tmp_path / "progress")
        ).awaitTermination()

    # The second line of each file is broken for the test.
    for ts, name in enumerate(["a.json", "deep/b.json"]):
        (landing / name).write_text(
            json.dumps({"userId": 1, "sessionId": 1, "ts": ts}) + f"\nbroken {ts}\n"
        )
        first_start = set() if ts else {"stream_replay"}
        assert run_with_commit_failures(catch_up) == {
            STAGING_LOGS.name,
            REJECTED_RECORDS.name,
            *first_start,
        }
    catch_up()

    assert values(warehouse.read(STAGING_LOGS), "ts") == [0, 1]
    assert values(warehouse.read(REJECTED_RECORDS), "raw_text") == [
        "broken 0",
        "broken 1",
    ]


def test_the_warehouse_stream_loads_only_new_files_and_survives_stops(
    spark, warehouse, tmp_path
):
    def catch_up():
        landing = live.Landing(spark, str(tmp_path / "logs"), str(tmp_path / "songs"))
        live.follow(
            "warehouse", landing, warehouse, str(tmp_path / "progress"), every=None
        ).awaitTermination()

    write_files(
        tmp_path,
        {
            "logs/1.json": make_log_line(ts=1),
            "songs/1.json": json.dumps(make_song_record()),
        },
    )
    catch_up()
    write_files(tmp_path, {"logs/2.json": make_log_line(ts=2, level="paid")})
    run_with_commit_failures(catch_up)

    assert values(warehouse.read(STAGING_LOGS), "ts") == [2]
    assert sorted(to_multiset(warehouse.read(SONGPLAYS), "songplay_id", "song_id")) == [
        (1, "S1"),
        (2, "S1"),
    ]
    assert values(warehouse.read(TIME), "start_time") == [at(1), at(2)]
    assert values(warehouse.read(USERS), "level") == ["paid"]


def test_a_stream_is_known_by_its_saved_progress_and_takes_files_of_any_age(
    spark, warehouse, tmp_path
):
    seen = []

    def count(_, rows, epoch):
        seen.append((epoch, rows.count()))

    def catch_up(progress, name="counting"):
        stream = stream_records(spark, str(tmp_path / "landing"))
        epochs.start(stream, count, warehouse, progress, name=name).awaitTermination()

    write_files(tmp_path, {"landing/new.json": "{}"})
    catch_up(f"{tmp_path}/progress")
    write_files(tmp_path, {"landing/old.json": "{}"})
    os.utime(tmp_path / "landing/old.json", (1, 1))
    catch_up(f"{tmp_path}/progress/")
    catch_up(f"{tmp_path}/other", "another")

    assert [(epoch.number, rows) for epoch, rows in seen] == [(0, 1), (1, 1), (0, 2)]
    first, resumed, other = (epoch.stream for epoch, _ in seen)
    assert first == resumed != other


def test_lost_progress_is_noticed_instead_of_skipping_rows(warehouse):
    run_micro_batches(warehouse, activity.count_hourly_plays, BATCHES)
    with pytest.raises(RuntimeError, match="ahead of the progress"):
        run_micro_batches(warehouse, activity.count_hourly_plays, BATCHES[:1])


def test_a_stream_that_takes_over_a_loaded_fact_skips_its_plays(spark, warehouse):
    warehouse.table(SONGPLAYS).append(
        create_df(spark, SONGPLAYS, [make_songplay(songplay_id=40)])
    )
    run_micro_batches(
        warehouse,
        loads.load_plays,
        [
            [make_event(userid=2)],
            [make_event(), make_event(userid=2, song="Second at that instant")],
        ],
    )
    assert sorted(to_multiset(warehouse.read(SONGPLAYS), "songplay_id", "user_id")) == [
        (40, 1),
        (41, 2),
        (42, 2),
    ]


def test_a_play_that_a_batch_load_stored_between_micro_batches_is_not_doubled(
    spark, warehouse, follow
):
    follow("songplays", {"1.json": make_log_line(userid=1)})
    load_star(
        warehouse,
        create_df(spark, STAGING_LOGS, [make_event(userid=2)]),
        create_df(spark, STAGING_SONGS, []),
    )
    follow(
        "songplays",
        {
            "2.json": "\n".join(
                [make_log_line(userid=2), make_log_line(song="Second at that instant")]
            )
        },
    )
    assert sorted(
        to_multiset(warehouse.read(SONGPLAYS), "songplay_id", "user_id").elements()
    ) == [(1, 1), (2, 2), (3, 1)]


def test_new_or_stale_progress_is_refused(warehouse, follow):
    follow("staging", {"1.json": make_log_line()})
    with pytest.raises(ProgressMismatch):
        follow("staging", {}, progress="new")
    with pytest.raises(ProgressMismatch):
        follow("visits", {})
    warehouse.reset()
    with pytest.raises(ProgressMismatch):
        follow("staging", {})
    follow("staging", {}, progress="new")
    assert warehouse.read(STAGING_LOGS).count() == 1


def test_a_backlog_drains_over_several_batches_that_leave_no_intermediates(
    spark, warehouse, follow
):
    shared = Path(get_shared_folder(spark).removeprefix("file:"))
    before = set(shared.rglob("part-*"))
    follow(
        "songplays",
        {f"{ts}.json": make_log_line(ts=ts) for ts in range(3)},
        batch_bytes=1,
    )
    assert values(warehouse.read(SONGPLAYS), "start_time") == [at(0), at(1), at(2)]
    assert len(warehouse.table(SONGPLAYS).writes) == 3
    assert set(shared.rglob("part-*")) <= before


def test_a_stream_takes_hidden_files_once_and_quarantines_unreadable_lines(
    warehouse, follow
):
    follow(
        "hourly-plays",
        {"_late/a.json": make_log_line() + "\nbroken for the test", "_SUCCESS": "done"},
    )
    follow(
        "hourly-plays",
        {"_b.json": make_log_line(userid=2), "c.json": make_log_line(userid=3)},
    )
    assert values(activity.hourly_plays(warehouse), "plays") == [3]
    (rejected,) = warehouse.read(live.get_quarantine_spec("hourly-plays")).collect()
    assert rejected.raw_text == "broken for the test" and rejected.path.endswith(
        "logs/_late/a.json"
    )


@pytest.mark.parametrize("name", ["warehouse", "star"])
def test_the_streams_of_the_whole_schema_follow_the_options_of_a_load(
    warehouse, follow, name
):
    follow(name, {"1.json": make_log_line(page="Home")}, page=None, strict=True)
    with pytest.raises(Exception, match="useragent:too_long"):
        follow(
            name, {"2.json": make_log_line(userid=2, useragent="x" * 300)}, strict=True
        )
    assert values(warehouse.read(SONGPLAYS), "song_id") == ["S1"]
    assert values(warehouse.read(USERS), "user_id") == [1]


def make_song_line(song_id: str) -> str:
    return json.dumps(make_song_record(song_id=song_id))


def test_song_files_are_loaded_once_without_the_stream_keeping_track_of_each(
    warehouse, follow, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "TASK_BYTES", 2_000)
    songs = {
        f"{number % 3}/a b/song-{number}.json": make_song_line(f"S{number}")
        for number in range(2, 20)
    }
    songs["large [1].json"] = "\n".join(
        make_song_line(f"S{number}") for number in range(20, 40)
    )
    songs["_late/marked.json"] = (
        "\ufeff" + make_song_line("S40") + "\nbroken for the test"
    )
    unfinished = dict.fromkeys(
        ["_temporary/0/a.json", "b.json._COPYING_", ".c.json.pending"],
        make_song_line("unfinished"),
    )
    write_files(tmp_path / "songs", songs | unfinished | {"empty.json": ""})
    follow("star", {"1.json": make_log_line()})
    (tmp_path / "songs" / "0" / "song-41.json.gz").write_bytes(
        gzip.compress(make_song_line("S41").encode())
    )
    follow("star", {})

    assert values(warehouse.read(SONGS), "song_id") == sorted(
        f"S{number}" for number in range(1, 42)
    )
    assert values(warehouse.read(live.get_quarantine_spec("star")), "raw_text") == [
        "broken for the test"
    ]
    tracked = [
        file.read_text()
        for file in (tmp_path / "progress" / "sources").glob("*/[0-9]*")
    ]
    assert tracked and not any("song-" in text for text in tracked)


def test_a_stream_that_keeps_running_takes_songs_that_land_without_any_log(
    spark, warehouse, tmp_path
):
    def wait_for(song_ids: list[str]) -> None:
        deadline = time.monotonic() + 300
        while values(warehouse.read(loads.CATALOGUED_TRACKS), "song_id") != song_ids:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    write_files(
        tmp_path, {"logs/1.json": make_log_line(), "songs/1.json": make_song_line("S1")}
    )
    landing = live.Landing(spark, str(tmp_path / "logs"), str(tmp_path / "songs"))
    query = live.follow(
        "late-matches", landing, warehouse, str(tmp_path / "progress"), every="1 second"
    )
    try:
        wait_for(["S1"])
        write_files(tmp_path, {"songs/2.json": make_song_line("S2")})
        wait_for(["S1", "S2"])
    finally:
        query.stop()
    assert not spark.streams.active


def test_state_is_read_only_beside_the_keys_of_a_batch(spark, warehouse):
    run_micro_batches(
        warehouse,
        loads.track_user_levels,
        [[make_event(userid=user) for user in range(200)]],
    )
    levels = ChangeLog(warehouse, loads.USER_LEVELS)
    beside = levels.read_beside(table(spark, "user_id bigint", [(7,)]))
    assert values(beside, "user_id") == [7]
    assert (len(beside.inputFiles()), len(levels.read().inputFiles())) == (1, 16)


def test_a_late_event_joins_two_visits_across_midnight(warehouse):
    before = MONDAY_MS - 30 * MINUTE_MS
    after = MONDAY_MS + 30 * MINUTE_MS
    run_micro_batches(
        warehouse,
        activity.merge_visits,
        [[make_event(ts=before, page="Home"), make_event(ts=after, page=None)]],
    )
    assert activity.current_visits(warehouse).count() == 2

    run_micro_batches(
        warehouse,
        activity.merge_visits,
        [
            [make_event(page="Home")],
            [make_event(ts=before), make_event(ts=after, page="Home")],
        ],
        1,
    )
    assert activity.current_visits(warehouse).collect() == [
        (1, at(before), at(after), 3, 1)
    ]


def test_a_play_is_matched_once_whether_its_song_comes_before_or_after(
    spark, warehouse
):
    def matches_after(number, events, songs):
        tracks = loads.plays_and_songs(
            create_df(spark, STAGING_LOGS, events),
            create_df(spark, STAGING_SONGS, songs),
        )
        run_with_commit_failures(
            lambda: loads.match_late_songs(warehouse, tracks, Epoch("test", number))
        )
        return sorted(
            to_multiset(
                warehouse.read(loads.PLAY_MATCHES), "user_id", "song_id"
            ).elements()
        )

    assert matches_after(0, [make_event(), make_event(song="Remix")], []) == []
    assert matches_after(1, [], [make_song_record()]) == [(1, "S1")]
    later_songs = [make_song_record(title="Remix"), make_song_record(song_id="S2")]
    assert matches_after(2, [make_event(), make_event(userid=2)], later_songs) == [
        (1, "S1"),
        (1, "S2"),
        (2, "S1"),
        (2, "S2"),
    ]


def test_a_change_log_is_merged_without_changing_its_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(epochs, "MERGED_FOLDERS", 2)
    log = ChangeLog(warehouse, TableSpec("pairs", {"k": "int", "v": "int"}, key=("k",)))
    expected = {}
    for number, changes in enumerate(
        [{1: 1, 2: 2, 3: 3}, {1: None}, {2: 20}, {1: 10, 3: None}, {4: 4}, {2: None}]
    ):
        rows = table(spark, "k int, v int", changes.items()).selectExpr(
            "*", "v IS NULL AS removed"
        )
        log.apply(Epoch("test", number), rows)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert to_multiset(log.read()) == Counter(expected.items())
        assert len(log.log.head.folders) <= 2


def test_the_folders_of_a_long_stream_stay_few_and_a_repeated_batch_still_gets_its_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(epochs, "MERGED_FOLDERS", 3)
    ledger = SeenRowsStore(warehouse, TableSpec("seen", {"id": "bigint"}, key=("id",)))
    folders = []
    for number in range(9):
        ledger.first_seen(Epoch("test", number), spark.range(number + 1))
        folders.append(len(ledger.table.head.folders))
    assert folders == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert values(ledger.first_seen(Epoch("test", 8), spark.range(9)), "id") == [8]
    assert values(ledger.table.read(), "id") == list(range(9))


@pytest.mark.parametrize(
    "batch_no", ["7", "int(id div 20) - 2", "int(id div 50) * 2147483647"]
)
def test_a_replay_delivers_each_row_once_in_several_batches_with_adaptive_execution(
    spark, warehouse, batch_no
):
    seen, adaptive = [], set()

    def record(_, rows, epoch):
        seen.append(values(rows, "id"))
        adaptive.add(rows.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    replay_staged_batches(
        [spark.range(100).selectExpr("id", f"{batch_no} AS batch_no")],
        record,
        warehouse,
    )
    assert len(seen) == REPLAY_BATCH_COUNT and sum(map(bool, seen)) > 1
    assert sorted(number for wave in seen for number in wave) == list(range(100))
    assert adaptive == {"true"}
