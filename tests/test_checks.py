"""Tests for the tables that column checks write alongside their reports, and for strict-mode failures."""

import pytest

from playmart.model import ARTISTS, SONGS, STAGING_LOGS, TableSpec
from playmart.operators.constraints import ConstraintError
from playmart.plans.staging import stage_files_atomically, get_file_staging_spec
from playmart.quality.columns import check_required_values, check_widths
from playmart.sources.json_records import LOG_SOURCE
from tests.support import (
    to_multiset,
    make_event,
    create_df,
    make_log_line,
    records,
    make_song_record,
    values,
)


def stored(warehouse, table_name):
    return warehouse.table(TableSpec(table_name, {}))


@pytest.fixture
def checked_rows(spark):
    return (
        create_df(
            spark,
            STAGING_LOGS,
            [
                make_event(),
                make_event(),
                make_event(userid=2, level=None, useragent=None),
            ],
        ),
        create_df(
            spark,
            SONGS,
            [make_song_record(), make_song_record(song_id="S2", title=None)],
        ),
        create_df(spark, ARTISTS, [{"artist_id": "A1", "name": "Band"}]),
    )


def test_null_check_writes_valid_and_invalid_rows_to_separate_tables(
    warehouse, checked_rows
):
    assert values(check_required_values(warehouse, *checked_rows), "column_name") == [
        "level",
        "title",
        "user_agent",
    ]
    assert values(stored(warehouse, "songplays_passing").read(), "user_id") == [1, 1]
    assert values(stored(warehouse, "songplays_violating").read(), "violations") == [
        ["level:null", "user_agent:null"]
    ]
    assert values(stored(warehouse, "catalogue_passing").read(), "song_id") == ["S1"]
    assert values(stored(warehouse, "catalogue_violating").read(), "song_id") == ["S2"]


def test_strict_null_check_raises_without_committing(warehouse, checked_rows):
    with pytest.raises(ConstraintError, match="lacks a required value"):
        check_required_values(warehouse, *checked_rows, strict=True)
    assert not any(
        stored(warehouse, name).exists for name in warehouse.root.subfolders()
    )


def test_oversized_values_are_quarantined_without_truncation(spark, warehouse):
    logs_df = create_df(
        spark,
        STAGING_LOGS,
        [
            make_event(song="x" * 256),
            make_event(song="é" * 129),
            make_event(song="x" * 5_000),
        ],
    )
    report_df = check_widths(warehouse, {"logs": logs_df}).filter(
        "column_name = 'song'"
    )
    assert report_df.collect() == [("logs", "song", 256, 2, 1, 5_000)]
    assert values(stored(warehouse, "logs_too_long").read(), "song") == [
        "x" * 5_000,
        "é" * 129,
    ]


def test_strict_width_check_raises_only_on_violation(spark, warehouse):
    with pytest.raises(ConstraintError, match="gender:too_long"):
        check_widths(
            warehouse,
            {"logs": create_df(spark, STAGING_LOGS, [make_event(gender="Ø")])},
            strict=True,
        )
    assert not stored(warehouse, "logs_too_long").exists
    check_widths(
        warehouse,
        {"logs": create_df(spark, STAGING_LOGS, [make_event(gender=None)])},
        strict=True,
    )


def test_staging_rejects_only_files_with_malformed_lines(spark, warehouse):
    # The last line of the first file is deliberately truncated.
    records_df = records(spark, [make_log_line(), "", '{"ts":'], "bad.json").union(
        records(spark, [make_log_line(ts=5)], "good.json")
    )
    report_df = stage_files_atomically(warehouse, LOG_SOURCE, records_df)
    assert sorted(to_multiset(report_df)) == [
        ("bad.json", 2, 3, False, 0),
        ("good.json", 1, None, True, 1),
    ]
    assert warehouse.read(get_file_staging_spec(LOG_SOURCE)).select(
        "path", "ts"
    ).collect() == [("good.json", 5)]
