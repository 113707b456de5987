import statistics
import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import jobs, packing
from playmart.llm.packing import (
    PackingOptions,
    assemble_sequences,
    pack_documents,
    place,
)
from playmart.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_numbered_documents,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset


def sum_contiguous_lengths(spans) -> dict:
    """Sum the lengths of (key, start, length) spans by key, asserting that each key's spans are contiguous from 0."""
    totals = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


@given(st.lists(st.integers(1, 100)), st.integers(1, 40), st.integers(1, 50))
def test_every_token_is_placed_once_within_capacity(lengths, capacity, min_cut):
    pieces = list(place(lengths, PackingOptions(capacity, min_cut=min_cut)))
    assert sum_contiguous_lengths(piece[:3] for piece in pieces) == dict(
        enumerate(lengths)
    )
    sequence_lengths = sum_contiguous_lengths(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert max(sequence_lengths.values(), default=0) <= capacity


def test_placement_prefers_lowest_cost_over_most_free_space():
    def assign_sequences(quadratic_cost: float) -> list[int]:
        return [
            piece.sequence
            for piece in place(
                [7, 4, 4, 2], PackingOptions(10, quadratic_cost=quadratic_cost)
            )
        ]

    assert assign_sequences(0.0) == [0, 1, 1, 0]
    assert assign_sequences(1.0) == [0, 1, 1, 1]


def test_costs_are_more_balanced_than_with_sequential_packing():
    rng = Random(0)
    options = PackingOptions(quadratic_cost=0.01)
    lengths = [int(rng.expovariate(1 / 100)) + 1 for _ in range(3000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    token_offset = 0
    for piece in place(lengths, options):
        balanced_costs[piece.sequence] += options.cost(piece.length)
    for length in lengths:
        sequential_costs[token_offset // options.capacity] += options.cost(length)
        token_offset += length
    assert statistics.pstdev(balanced_costs.values()) < 0.7 * statistics.pstdev(
        sequential_costs.values()
    )


def test_pieces_match_reference_tokenizer_with_little_padding(spark, corpus):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    expected_ids = {
        key: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for key, text in read_texts(corpus).items()
    }
    pieces = jobs.packed_pieces(spark, corpus).collect()
    assert sum_contiguous_lengths(piece[:3] for piece in pieces) == {
        key: len(token_ids) for key, token_ids in expected_ids.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *expected_ids[doc_id][start : start + length])
        )
        assert doc_tokens == len(expected_ids[doc_id])
    sequence_lengths = sum_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert all(length <= 1024 for length in sequence_lengths)
    assert sum(sequence_lengths) >= 0.99 * 1024 * len(sequence_lengths)


def test_packing_across_multiple_pools_is_complete_and_order_independent(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_BYTES", 50_000)
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_prose(seed % 3)) for seed in range(200, 260)),
    ]
    pieces_df = pack_documents(documents(spark, rows), str.encode)
    assert to_multiset(
        pack_documents(
            with_conflicting_columns(documents(spark, rows[::-1])).repartition(3),
            str.encode,
        )
    ) == to_multiset(pieces_df)
    expected = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert (
        to_multiset(pieces_df.filter("start = 0"), "doc_id", "doc_tokens") == expected
    )
    assert (
        max(
            sum_contiguous_lengths(
                pieces_df.select("sequence_id", "offset", "length").collect()
            ).values()
        )
        == 1024
    )


def test_sequences_are_assembled_in_order_and_padded(spark):
    pieces_df = pack_documents(
        create_numbered_documents(spark, ["\x01", "\x02\x03\x04", None]),
        str.encode,
        PackingOptions(capacity=9, end_id=7),
    )
    (sequence,) = assemble_sequences(pieces_df, capacity=9, pad_id=300).collect()
    assert sequence.lengths == [4, 2, 1]
    assert struct.unpack("<9I", sequence.token_ids) == (2, 3, 4, 7, 1, 7, 7, 300, 300)


@pytest.mark.parametrize("repeated", [(7, "again"), (None, None)])
def test_skewed_duplicate_rows_are_fully_packed_across_partitions(
    spark, monkeypatch, repeated
):
    monkeypatch.setattr(packing, "POOL_BYTES", 2_000)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100, 6_100)] + [
        repeated
    ] * 3_001
    pieces_df = pack_documents(documents(spark, rows), lambda text: list(text.encode()))
    assert to_multiset(pieces_df, "doc_id", "length") == Counter(
        (doc_id, len(text or "") + 1) for doc_id, text in rows
    )
    assert max(to_multiset(pieces_df, "sequence_id", "offset").values()) == 1
    assert (
        max(to_multiset(pieces_df.select("doc_id", F.spark_partition_id())).values())
        < 1_000
    )
    assert to_multiset(
        pack_documents(
            documents(spark, rows[::-1]).repartition(3),
            lambda text: list(text.encode()),
        )
    ) == to_multiset(pieces_df)
