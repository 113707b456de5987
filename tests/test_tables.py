"""Tests that table writes are atomic and never delete files from disk."""

import dataclasses
from pathlib import Path

import pytest

from playmart.model import DECLARED_TABLES, LATEST_PLAYS, USERS, TableSpec
from playmart.sources.tables import ConcurrentWriteError, commit_in_order, draft_split
from playmart.streaming.loads import LOADED_PLAYS
from tests.support import create_df, values

NUMBERS_SPEC = TableSpec("numbers", {"id": "bigint"})
OTHERS_SPEC = TableSpec("others", {"id": "bigint"})


def create_failing_df(spark):
    return spark.range(0, 80, 1, 8).selectExpr(
        "if(id < 79, id, raise_error('lost')) AS id"
    )


def test_append_returns_only_added_rows(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    table.append(spark.range(2))
    assert values(table.append(spark.range(2, 4)), "id") == [2, 3]
    assert values(warehouse.read(NUMBERS_SPEC), "id") == [0, 1, 2, 3]


def test_append_resolves_columns_by_name(spark, warehouse):
    spec = TableSpec("pairs", {"a": "int", "b": "string"})
    appended_df = warehouse.table(spec).append(
        spark.sql("SELECT 'x' AS b, true AS extra, 1L AS a")
    )
    assert appended_df.dtypes == [("a", "int"), ("b", "string")]
    assert appended_df.collect() == [(1, "x")]


def test_replace_from_same_table_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    snapshot_df = table.append(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert values(snapshot_df, "id") == [0, 1, 2]
    assert values(warehouse.read(NUMBERS_SPEC), "id") == [10, 11, 12]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_task_failure_during_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table(NUMBERS_SPEC)
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(create_failing_df(spark))
    assert values(warehouse.read(NUMBERS_SPEC), "id") == [0, 1]


def test_draft_is_not_visible_until_committed(spark, warehouse):
    draft = warehouse.table(NUMBERS_SPEC).draft(spark.range(2))
    assert warehouse.read(NUMBERS_SPEC).count() == 0
    draft.commit()
    assert warehouse.read(NUMBERS_SPEC).count() == 2


def test_no_step_is_committed_if_another_fails(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        commit_in_order(
            spark,
            lambda: warehouse.table(NUMBERS_SPEC).draft(spark.range(2)),
            lambda: warehouse.table(OTHERS_SPEC).draft(create_failing_df(spark)),
        )
    assert not warehouse.table(NUMBERS_SPEC).exists


def test_rejects_concurrent_write(spark, warehouse):
    first_writer = warehouse.table(NUMBERS_SPEC)
    second_writer = warehouse.table(NUMBERS_SPEC)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert values(warehouse.read(NUMBERS_SPEC), "id") == [0]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.table(NUMBERS_SPEC).append(spark.range(1))
    mismatched_table = warehouse.table(
        dataclasses.replace(NUMBERS_SPEC, types={"id": "string"})
    )
    assert mismatched_table.read().dtypes == [("id", "bigint")]
    with pytest.raises(ValueError, match="replaced"):
        mismatched_table.append(spark.range(1))


def test_finds_latest_version_for_any_history_length(warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    for version in range(20):
        assert warehouse.table(NUMBERS_SPEC).version == version
        table.publish(table.head)


def test_written_since_includes_rows_from_replace(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    table.append(spark.range(1))
    table.append(spark.range(1, 3))
    assert values(table.written_since(1), "id") == [1, 2]
    table.replace(spark.range(1))
    assert values(table.written_since(1), "id") == [0]


def test_rewrite_copies_only_folders_with_affected_rows(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    for start_id in (0, 10, 20):
        table.append(spark.range(start_id, start_id + 2))
    folders_before = table.head.folders
    for _ in range(2):
        table.rewrite(
            affected=lambda df: df.filter("id = 11"),
            change=lambda df: df.filter("id <> 11"),
        )
    assert values(warehouse.read(NUMBERS_SPEC), "id") == [0, 1, 10, 20, 21]
    assert table.version == 4
    assert set(folders_before) - set(table.head.folders) == {folders_before[1]}


def test_unused_folders_lists_expired_versions_and_uncommitted_writes(spark, warehouse):
    numbers_table = warehouse.table(NUMBERS_SPEC)
    others_table = warehouse.table(OTHERS_SPEC)
    valid_draft, rejected_draft = draft_split(
        spark.range(2), "id > 0", numbers_table, others_table
    )
    valid_draft.commit()
    rejected_draft.commit()
    uncommitted_draft = numbers_table.draft(spark.range(1))
    numbers_table.replace(spark.range(3))

    def get_unused_folders(retained_versions):
        return {
            uri.removeprefix(f"{warehouse.root.uri}/")
            for uri in warehouse.unused_folders(retained_versions)
        }

    assert get_unused_folders(2) == {*uncommitted_draft.folders}
    assert get_unused_folders(1) == {*uncommitted_draft.folders, *valid_draft.folders}


def test_commit_notes_are_preserved_by_replace_and_cleared_by_drop(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    table.draft(spark.range(1)).noting("progress", [3]).commit()
    table.replace(table.read())
    assert warehouse.table(NUMBERS_SPEC).head.notes == {"progress": [3]}
    table.drop()
    assert warehouse.table(NUMBERS_SPEC).head.notes == {}


@pytest.mark.parametrize(
    "fails, failed", [("id > 2", [3, 4]), ("false", []), ("true", [0, 1, 2, 3, 4])]
)
def test_draft_split_routes_each_row_to_exactly_one_table(
    spark, warehouse, fails, failed
):
    valid_draft, rejected_draft = draft_split(
        spark.range(5),
        fails,
        warehouse.table(NUMBERS_SPEC),
        warehouse.table(OTHERS_SPEC),
    )
    assert values(rejected_draft.commit(), "id") == failed
    assert values(valid_draft.commit(), "id") + failed == [0, 1, 2, 3, 4]


def test_create_preserves_existing_data(spark, warehouse):
    warehouse.table(USERS).append(create_df(spark, USERS, [{"user_id": 1}]))
    warehouse.create()
    assert all(warehouse.table(spec).exists for spec in DECLARED_TABLES)
    assert values(warehouse.read(USERS), "user_id") == [1]


def test_reset_handles_missing_empty_and_populated_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.reset()
    warehouse.reset()
    for spec in (*DECLARED_TABLES, LATEST_PLAYS, LOADED_PLAYS):
        warehouse.table(spec).append(create_df(spark, spec, [{}]))
    files_before = set(Path(tmp_path).rglob("*"))

    warehouse.reset()

    for spec in DECLARED_TABLES:
        assert warehouse.table(spec).exists
        assert warehouse.read(spec).dtypes == list(spec.types.items())
        assert warehouse.read(spec).isEmpty()
    assert (
        not warehouse.table(LATEST_PLAYS).exists
        and not warehouse.table(LOADED_PLAYS).exists
    )
    assert files_before <= set(Path(tmp_path).rglob("*"))
