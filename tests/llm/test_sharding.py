from collections import Counter

import pytest
import xxhash

from playmart.llm import jobs
from playmart.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, settings


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(range(64))
    assert set(Counter(slot_table).values()) == {1024, 1025}
    assert build_slot_table([*range(63, -1, -1), 5]) == slot_table


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = build_slot_table(range(32))
    after = build_slot_table(range(33))
    assert sum(old != new != 32 for old, new in zip(before, after)) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), ([1], 1), ([1], 9), (range(8), 7), ([1], 1_000_033)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_each_document_is_stored_once_in_its_assigned_shard(spark, corpus):
    slot_table = build_slot_table(range(64))
    expected = Counter()
    for doc_id, text in read_texts(corpus).items():
        slot = int.from_bytes(
            xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
        ) % len(slot_table)
        expected[doc_id, slot_table[slot], slot, len(text.encode())] += 1
    assert to_multiset(jobs.document_shards(spark, corpus)) == expected


def test_write_shards_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    written_df = write_shards(
        assign_shards(with_conflicting_columns(docs), build_slot_table(range(3), 7)),
        str(tmp_path / "shards"),
    )
    assert to_multiset(written_df, "doc_id", "text") == to_multiset(docs)
    assert len(to_multiset(written_df, "doc_id", "shard")) == len(
        to_multiset(docs, "doc_id")
    )
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }


def test_shard_assignment_uses_broadcast_join_without_python_udf(spark):
    plan = get_executed_plan(
        assign_shards(spark.range(100), build_slot_table(range(4), 101), key="id")
    )
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in ("hashpartitioning", "Python", "RDD"))


def test_skewed_shard_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "'hot' AS source", "sha1(string(id)) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        written_df = write_shards(
            assign_shards(skewed_df, build_slot_table(range(4), 101), key="source"),
            str(tmp_path / "shards"),
        )
    assert len(written_df.inputFiles()) > 2
