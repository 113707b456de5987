"""Load behaviour: quarantine, strict mode, commit order, file sort order, idempotency and failure recovery."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet
import pytest

from playmart.model import (
    ARTISTS,
    DECLARED_TABLES,
    LOAD_STATE_TABLES,
    REJECTED_EVENTS,
    REJECTED_RECORDS,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.operators.constraints import ConstraintError
from playmart.plans import erasure, export, maintenance
from playmart.plans.drill import SimulatedLoadFailure, FaultInjectingWarehouse
from playmart.plans.load import (
    LoadOptions,
    full_load,
    load_folders,
    load_time_from_logs,
    load_star,
    load_users,
)
from playmart.plans.songplays import with_concatenated_ids
from playmart.plans.validated import REJECTED_SONGS, load_validated
from playmart.quality.keys import dangling_keys, duplicate_keys
from playmart.sources.tables import Table
from playmart.sources.warehouse import Warehouse
from tests.support import (
    MONDAY_MS,
    at,
    to_multiset,
    make_event,
    create_df,
    make_log_line,
    settings,
    make_song_record,
    run_with_commit_failures,
    make_songplay,
    values,
    write_files,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def load(warehouse, events, songs=(), **options):
    spark = warehouse.spark
    staging_dfs = create_df(spark, STAGING_LOGS, events), create_df(
        spark, STAGING_SONGS, songs
    )
    return load_star(warehouse, *staging_dfs, LoadOptions(**options))


def snapshot_tables(warehouse, specs=DECLARED_TABLES + LOAD_STATE_TABLES):
    return {
        spec.name: Counter(map(repr, warehouse.read(spec).collect())) for spec in specs
    }


def collect_ids_by_file(df, column):
    ids_by_file = [
        pyarrow.parquet.read_table(uri.removeprefix("file://"))[column].to_pylist()
        for uri in df.inputFiles()
    ]
    return sorted(filter(None, ids_by_file))


def assert_sorted_into_disjoint_ranges(df, column):
    ids_by_file = collect_ids_by_file(df, column)
    assert len(ids_by_file) > 1
    assert all(ids == sorted(ids) for ids in ids_by_file)
    assert all(
        prev_ids[-1] < next_ids[0]
        for prev_ids, next_ids in zip(ids_by_file, ids_by_file[1:])
    )


@pytest.fixture
def delivery(tmp_path):
    """Folders with a play logged twice, a guest, an overlong level and two records broken for the test."""
    files = {
        "logs/2020/11/a.json": "\n".join(
            [make_log_line(), make_log_line(), make_log_line(userid=""), "", '{"cut']
        ),
        "logs/b.json": make_log_line(userid=2, level="premium"),
        "songs/A/B/one.json": json.dumps(make_song_record()),
        "songs/A/C/two.json": json.dumps(make_song_record(year="soon")),
    }
    write_files(tmp_path, files)
    return str(tmp_path / "logs"), str(tmp_path / "songs")


def test_load_quarantines_invalid_rows_and_is_idempotent(warehouse, delivery):
    full_load(warehouse, *delivery)

    assert warehouse.read(SONGPLAYS).collect() == [tuple(make_songplay().values())]
    assert warehouse.read(STAGING_LOGS).count() == 3
    rejected = warehouse.read(REJECTED_RECORDS).orderBy("source").collect()
    assert [(row.reason, row.bad_key) for row in rejected] == [
        ("not_object", None),
        ("bad_number", "year"),
    ]
    assert rejected[0].raw_text == '{"cut' and rejected[0].path.endswith(
        "logs/2020/11/a.json"
    )
    assert sorted(
        warehouse.read(REJECTED_EVENTS)
        .select("target", "violations", "level")
        .collect()
    ) == [
        ("songplays", ["level:too_long"], "premium"),
        ("users", ["level:too_long"], "premium"),
    ]

    first_snapshot = snapshot_tables(warehouse)
    load_folders(warehouse, *delivery)
    assert snapshot_tables(warehouse) == first_snapshot


def test_full_load_overwrites_existing_data(warehouse, delivery):
    load(warehouse, [make_event(ts=MONDAY_MS + 5, level="paid"), make_event(userid=9)])
    full_load(warehouse, *delivery)
    assert sorted(to_multiset(warehouse.read(USERS), "user_id", "level")) == [
        (1, "free")
    ]
    assert values(warehouse.read(SONGPLAYS), "songplay_id") == [1]
    assert values(warehouse.read(TIME), "start_time") == [at(MONDAY_MS)]


def test_strict_load_stages_nothing_on_malformed_record(warehouse, delivery):
    with pytest.raises(ConstraintError, match="cannot be read"):
        load_folders(warehouse, *delivery, LoadOptions(strict=True))
    assert not any(snapshot_tables(warehouse).values())


def test_strict_load_commits_nothing_on_constraint_violation(warehouse):
    with pytest.raises(ConstraintError, match="location:null"):
        load(
            warehouse,
            [make_event(), make_event(location=None)],
            [make_song_record()],
            strict=True,
        )
    assert not any(snapshot_tables(warehouse).values())
    assert load(warehouse, [make_event()], strict=True)[SONGPLAYS.name].count() == 1


@pytest.mark.parametrize(
    "logged, song, label",
    [
        ({"useragent": "x" * 5_000}, {}, "useragent:too_long"),
        ({"page": "Home", "location": "é" * 129}, {}, "location:too_long"),
        ({}, {"title": "x" * 257}, "title:too_long"),
        *(
            ({}, {column: None}, f"{column}:null")
            for column in ("title", "artist_name", "duration")
        ),
    ],
)
def test_strict_load_enforces_length_and_not_null_constraints(
    warehouse, logged, song, label
):
    with pytest.raises(ConstraintError, match=label):
        load(
            warehouse,
            [make_event(), make_event(**logged)],
            [make_song_record(**song)],
            strict=True,
        )
    assert not warehouse.tables()


def test_validated_load_enforces_keys_and_quarantines_rows_untruncated(
    spark, warehouse
):
    events = [
        make_event(),
        make_event(),
        make_event(song="Zither"),
        make_event(ts=-1),
        make_event(userid=2, useragent="x" * 300),
        make_event(ts=5),
    ]
    staging_dfs = create_df(spark, STAGING_LOGS, events), create_df(
        spark, STAGING_SONGS, [make_song_record(), make_song_record(title=None)]
    )
    with pytest.raises(ConstraintError, match="not_unique"):
        load_validated(
            warehouse,
            create_df(spark, STAGING_LOGS, events[:3]),
            staging_dfs[1].limit(0),
            strict=True,
        )
    assert not warehouse.tables()

    load_validated(warehouse, *staging_dfs)
    plays = to_multiset(warehouse.read(SONGPLAYS), "songplay_id", "song_id")
    assert sorted(plays) == [(15, "S1"), (int(f"2{MONDAY_MS}"), "S1")]
    assert sorted(
        warehouse.read(REJECTED_EVENTS)
        .select("violations", "song", "useragent")
        .collect()
    ) == [
        (["ts:out_of_range"], "Tune", "app"),
        (["useragent:too_long"], "Tune", "x" * 300),
        (["userid|sessionid|ts:not_unique"], "Zither", "app"),
    ]
    assert values(warehouse.read(REJECTED_SONGS), "violations") == [["title:null"]]
    assert all(
        check(warehouse.snapshot(STAR_TABLES)).isEmpty()
        for check in (duplicate_keys, dangling_keys)
    )


def test_interrupted_erasure_resumes_and_purges_user_from_all_files(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    committed = []
    original_publish = Table.publish
    inactive_user = {"userid": 777, "ts": MONDAY_MS - 1}
    events = [
        make_event(),
        make_event(ts=5),
        make_event(userid=None, ts=5),
        make_event(**inactive_user),
        make_event(**inactive_user, level="premium"),
    ]
    load(warehouse, events)
    warehouse.table(STAGING_LOGS).append(create_df(spark, STAGING_LOGS, events))

    monkeypatch.setattr(
        Table,
        "publish",
        lambda table, commit: (
            original_publish(table, commit),
            committed.append(table.spec),
        ),
    )
    run_with_commit_failures(
        lambda: erasure.erase_inactive_listeners(warehouse, at(MONDAY_MS))
    )
    assert len(committed) == 5 and committed[-1].name == USERS.name
    assert erasure.erase_inactive_listeners(warehouse, at(MONDAY_MS)).collect() == [
        (1, False, 0, 0, 0, 5)
    ]
    assert values(warehouse.read(STAGING_LOGS), "userid") == [None, 1, 1]

    warehouse.remove_old_versions()
    files = Path(warehouse.root.uri.removeprefix("file:")).rglob("*.parquet")
    rows = [
        row
        for file in files
        for row in pyarrow.parquet.ParquetFile(file).read().to_pylist()
    ]
    assert rows and not any(777 in row.values() for row in rows)


@pytest.mark.parametrize(
    "time_from_log, last_two",
    [(False, ["songplays", "time"]), (True, ["time", "songplays"])],
    ids=["fact", "log"],
)
def test_tables_are_committed_in_order(warehouse, monkeypatch, time_from_log, last_two):
    committed, original_publish = [], Table.publish
    monkeypatch.setattr(
        Table,
        "publish",
        lambda table, commit: (
            committed.append(table.spec),
            original_publish(table, commit),
        ),
    )
    load(warehouse, [make_event()], [make_song_record()], time_from_log=time_from_log)
    assert [spec.name for spec in committed if spec in STAR_TABLES] == [
        "users",
        "songs",
        "artists",
        *last_two,
    ]


def test_load_retried_after_each_commit_failure_matches_uninterrupted_load(
    spark, warehouse, tmp_path
):
    events = [
        make_event(),
        make_event(ts=MONDAY_MS + 1, level="paid"),
        make_event(location=None),
    ]
    songs = [make_song_record()]
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    load(baseline_warehouse, events, songs)

    failed_tables = run_with_commit_failures(lambda: load(warehouse, events, songs))
    assert failed_tables >= {spec.name for spec in STAR_TABLES}
    assert snapshot_tables(warehouse) == snapshot_tables(baseline_warehouse)


def test_partial_write_from_injected_failure_is_invisible_to_readers(
    spark, warehouse, tmp_path
):
    with pytest.raises(SimulatedLoadFailure):
        load(
            FaultInjectingWarehouse(spark, warehouse.root.uri),
            [make_event(ts=ts) for ts in range(10)],
        )
    files = (tmp_path / "warehouse" / "songplays").rglob("*.parquet")
    assert sum(pyarrow.parquet.read_metadata(file).num_rows for file in files) == 5
    assert (warehouse.read(USERS).count(), warehouse.read(SONGPLAYS).count()) == (1, 0)


def test_late_arriving_event_does_not_overwrite_newer_level(spark, warehouse):
    def load_and_get_level(**overrides):
        return (
            load_users(
                warehouse, create_df(spark, STAGING_LOGS, [make_event(**overrides)])
            )
            .first()
            .level
        )

    assert load_and_get_level(ts=10, level="free") == "free"
    assert load_and_get_level(ts=30, level="paid") == "paid"
    assert load_and_get_level(ts=20, level="free") == "paid"
    # An update blocked by a name mismatch still counts as the user's latest event.
    assert load_and_get_level(ts=50, level="free", lastname="Other") == "paid"
    assert load_and_get_level(ts=40, level="free") == "paid"


def test_ids_and_time_dimension_account_for_external_fact_writes(spark, warehouse):
    def load_and_get_id(ts):
        return load(warehouse, [make_event(ts=ts)])[SONGPLAYS.name].first().songplay_id

    assert [load_and_get_id(1), load_and_get_id(2)] == [1, 2]
    warehouse.table(SONGPLAYS).append(
        create_df(spark, SONGPLAYS, [make_songplay(songplay_id=70, start_time=at(7))])
    )
    assert load_and_get_id(3) == 71
    warehouse.table(SONGPLAYS).replace(
        create_df(spark, SONGPLAYS, [make_songplay(songplay_id=-5, start_time=at(8))])
    )
    assert load_and_get_id(4) == -4
    assert values(warehouse.read(TIME), "start_time") == [
        at(ts) for ts in (1, 2, 3, 4, 7, 8)
    ]


def test_options_keep_all_versions_and_store_null_ids(warehouse):
    songs = [
        make_song_record(),
        make_song_record(artist_name="Band feat. Guest", year=0),
    ]
    load(
        warehouse,
        [make_event(artist="Band feat. Guest"), make_event(ts=1, song="?")],
        songs,
        all_versions=True,
        unmatched=None,
    )
    assert (warehouse.read(SONGS).count(), warehouse.read(ARTISTS).count()) == (2, 2)
    assert values(warehouse.read(SONGPLAYS), "song_id") == [None, "S1"]


def test_out_of_range_timestamp_is_quarantined(warehouse):
    for _ in range(2):
        load(warehouse, [make_event(), make_event(ts=2**63 - 1)], time_from_log=True)
    for spec in (SONGPLAYS, TIME):
        assert values(warehouse.read(spec), "start_time") == [at(MONDAY_MS)]
    assert values(warehouse.read(REJECTED_EVENTS), "violations") == [
        ["ts:out_of_range"]
    ]


def test_time_dimension_load_quarantines_out_of_range_timestamps_from_any_page(
    spark, warehouse
):
    events = [make_event(page="Home"), make_event(page="Home", ts=2**63 - 1)]
    assert (
        load_time_from_logs(warehouse, create_df(spark, STAGING_LOGS, events)).count()
        == 1
    )
    load(warehouse, [*events, make_event(page=None, ts=-(2**63))], time_from_log=True)
    rejected = to_multiset(warehouse.read(REJECTED_EVENTS), "target", "ts")
    assert sorted(rejected.elements()) == [("time", -(2**63)), ("time", 2**63 - 1)]


def test_each_star_table_is_stored_sorted_by_its_key(spark, warehouse):
    shuffled_ids = [n * 37 % 101 for n in range(101)]
    with settings(spark, NO_COALESCE_CONF):
        load(
            warehouse,
            [make_event(ts=n, userid=-n) for n in shuffled_ids],
            [
                make_song_record(song_id=f"S{n}", artist_id=f"A{n}")
                for n in shuffled_ids
            ],
        )
    for spec in STAR_TABLES:
        assert_sorted_into_disjoint_ranges(warehouse.read(spec), *spec.key)


def test_rewrite_sorted_preserves_all_rows(spark, warehouse):
    fact_table = warehouse.table(SONGPLAYS)
    original_df = fact_table.append(
        create_df(
            spark,
            SONGPLAYS,
            [make_songplay(songplay_id=n * 37 % 50) for n in range(200)],
        )
    )
    with settings(spark, NO_COALESCE_CONF):
        rewritten_df = maintenance.rewrite_sorted(fact_table)
    assert to_multiset(rewritten_df) == to_multiset(original_df)
    assert_sorted_into_disjoint_ranges(rewritten_df, "songplay_id")


def test_concatenated_ids_can_exceed_64_bits(spark):
    literal_exprs = [
        f"{value!r} AS {column}"
        for column, value in make_event().items()
        if column != "ts"
    ]
    numbered_df = with_concatenated_ids(
        spark.range(1_000_000).selectExpr(f"{MONDAY_MS} + id AS ts", *literal_exprs)
    )
    assert (
        numbered_df.filter("row_no = 1000000").first().songplay_id
        == int(f"1000000{MONDAY_MS + 999_999}")
        > 2**63
    )


def test_deduplication_spans_loads_and_rerun_writes_nothing(spark, warehouse):
    fact_table = warehouse.table(SONGPLAYS)
    for songplay_id, user_id in enumerate([7, 8, 7]):
        fact_table.append(
            create_df(
                spark,
                SONGPLAYS,
                [make_songplay(songplay_id=songplay_id, user_id=user_id)],
            )
        )
    unaffected_folder = fact_table.head.folders[1]
    for _ in range(2):
        assert values(maintenance.remove_repeats(fact_table), "songplay_id") == [0, 1]
    assert fact_table.version == 4 and unaffected_folder in fact_table.head.folders


def test_deduplication_keeps_file_id_ranges_disjoint(spark, warehouse):
    fact_table = warehouse.table(SONGPLAYS)
    fact_table.append(
        create_df(
            spark,
            SONGPLAYS,
            [make_songplay(songplay_id=n, user_id=n % 150) for n in range(200)],
        )
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_sorted_into_disjoint_ranges(
            maintenance.remove_repeats(fact_table), "songplay_id"
        )


def test_backfill_updates_only_unmatched_plays(spark, warehouse):
    unmatched_play = make_songplay(song_id="None", artist_id="None")
    unaffected_plays = [
        make_songplay(song_id="S9"),
        {**unmatched_play, "user_id": 2},
        make_songplay(user_id=2, song_id=None),
    ]
    fact_table = warehouse.table(SONGPLAYS)
    fact_table.append(
        create_df(
            spark,
            SONGPLAYS,
            [
                unmatched_play,
                unmatched_play,
                make_songplay(song_id=None),
                *unaffected_plays,
            ],
        )
    )
    staging_dfs = create_df(
        spark, STAGING_LOGS, [make_event(), make_event()]
    ), create_df(spark, STAGING_SONGS, [make_song_record()])

    assert maintenance.backfill_song_ids(fact_table, *staging_dfs).count() == 3
    assert to_multiset(warehouse.read(SONGPLAYS)) == to_multiset(
        create_df(spark, SONGPLAYS, [make_songplay()] * 3 + unaffected_plays)
    )
    assert maintenance.backfill_song_ids(fact_table, *staging_dfs).count() == 0


def test_repair_calendar_corrects_time_dimension(spark, warehouse):
    expected = [(at(0), 0, 1, 1, 1, 1970, 4), (at(MONDAY_MS), 0, 9, 46, 11, 2020, 1)]
    time_table = warehouse.table(TIME)
    time_table.append(
        create_df(
            spark,
            TIME,
            [
                dict(zip(TIME.columns, row))
                for row in [expected[0], expected[1][:2] + expected[1][3:]]
            ],
        )
    )
    assert maintenance.repair_calendar(time_table).collect() == [(*expected[1], 5)]
    assert sorted(to_multiset(warehouse.read(TIME))) == expected
    assert maintenance.repair_calendar(time_table).isEmpty()


def test_delete_null_keys_is_idempotent(spark, warehouse):
    staging_table = warehouse.table(STAGING_SONGS)
    staging_table.append(
        create_df(
            spark,
            STAGING_SONGS,
            [{}, {"song_id": "S1"}, *[make_song_record(song_id="")] * 2],
        )
    )
    for expected_counts in ([1, 1], [0, 0]):
        assert (
            values(
                maintenance.delete_null_keys(staging_table, ["song_id", "artist_id"]),
                "rows_deleted",
            )
            == expected_counts
        )
    assert values(warehouse.read(STAGING_SONGS), "song_id") == ["", ""]


def test_export_overwrites_previous_export(spark, warehouse):
    def export_and_get_partitions(*timestamps):
        plays_df = create_df(
            spark, SONGPLAYS, [make_songplay(start_time=at(ts)) for ts in timestamps]
        )
        export.export_by_month(
            warehouse,
            export.denormalize_plays(
                plays_df, *map(warehouse.read, (USERS, SONGS, ARTISTS, TIME))
            ),
        )
        return {
            uri.split("/")[-2] for uri in warehouse.read(export.WIDE_PLAYS).inputFiles()
        }

    assert export_and_get_partitions(0, MONDAY_MS) == {
        "play_month=1970-01",
        "play_month=2020-11",
    }
    assert export_and_get_partitions(MONDAY_MS) == {"play_month=2020-11"}
