import itertools
import re
from collections import Counter, defaultdict
from random import Random

import pytest
import xxhash

from playmart import runtime
from playmart.llm import golay, jobs, simhash
from playmart.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_numbered_documents,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, table


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def flip_bits(fingerprint: int, bits) -> int:
    return ((fingerprint ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def is_within_hamming_distance(left: int, right: int, max_distance: int = 3) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts(corpus).items()
    }
    edges = [
        (src, dst)
        for src, dst in itertools.combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[src], fingerprints[dst])
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert to_multiset(jobs.near_duplicates(spark, corpus)) == Counter(expected)


def test_words_within_hamming_distance_two_share_a_codeword():
    def get_nearby_codewords(word: int) -> list[int]:
        return [
            word ^ error_pattern
            for error_pattern in golay.corrections()[golay.syndrome(word)]
        ]

    # The Golay code is linear, so testing one word per syndrome covers all words.
    for word in range(2048):
        codewords = get_nearby_codewords(word)
        assert len(codewords) in (1, 6) and not any(map(golay.syndrome, codewords))
        assert all(
            get_nearby_codewords(word ^ 1 << bit)[0] in codewords
            for bit in range(golay.WORD_BITS)
        )


def test_fingerprints_within_hamming_distance_three_share_a_key(spark):
    rng = Random(0)
    bit_flips = [
        bits for count in (1, 2, 3) for bits in itertools.combinations(range(64), count)
    ]
    pairs = [
        (base := rng.randrange(-(2**63), 2**63), flip_bits(base, bits))
        for bits in bit_flips
    ]
    key_table = golay.fuzzy_keys(
        table(spark, "fingerprint bigint", zip(itertools.chain(*pairs)))
    ).toArrow()
    keys_by_fingerprint = defaultdict(set)
    for key, fingerprint in zip(*key_table.to_pydict().values()):
        keys_by_fingerprint[fingerprint].add(key)
    assert all(
        keys_by_fingerprint[left] & keys_by_fingerprint[right] for left, right in pairs
    )
    unrelated_key_counts = Counter(
        key for left, _ in pairs for key in keys_by_fingerprint[left]
    )
    assert sum(count > 1 for count in unrelated_key_counts.values()) < 0.02 * len(pairs)


@pytest.mark.parametrize("distance", [1, 3])
def test_slicing_oversized_buckets_preserves_connected_components(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "SLICE_SIZE", 16)
    rng = Random(distance)
    fingerprints = {
        flip_bits(12345, rng.sample(range(0, 64, 3), rng.choice([1, 2, 3, 7])))
        for _ in range(900)
    }
    pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    edges = build_spanning_edges(
        table(spark, "fingerprint bigint", zip(fingerprints)), distance
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) <= 8 * len(fingerprints)


@pytest.mark.parametrize("crowd", [1, 40])
def test_rekeying_oversized_buckets_preserves_connected_components(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(simhash, "CROWD_SIZE", crowd)
    rng = Random(crowd)
    fingerprints = {
        flip_bits(-12345, rng.sample(range(22, 64), rng.choice([2, 3, 4, 6])))
        for _ in range(600)
    }
    fingerprints |= {
        flip_bits(base, bits)
        for base in (2**62 // 3, 2**62 // 7)
        for bits in ([], [1, 30, 63])
    }
    pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair)
    ]
    edges = build_spanning_edges(
        table(spark, "fingerprint bigint", zip(fingerprints))
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


@pytest.fixture
def plans_of_passes(spark, monkeypatch) -> list[str]:
    """Return each pass's candidate-generation plan for two similar fingerprints, treating every bucket as oversized."""
    plans, find_candidates = [], simhash._meetings

    def capture_plan(*args):
        plans.append(get_executed_plan(candidates_df := find_candidates(*args)))
        return candidates_df

    monkeypatch.setattr(simhash, "CROWD_SIZE", 1)
    monkeypatch.setattr(simhash, "_meetings", capture_plan)
    build_spanning_edges(
        runtime.materialize(table(spark, "fingerprint bigint", [(0,), (1,)]))
    )
    return plans


def test_keys_are_not_broadcast_for_small_inputs(plans_of_passes):
    assert ["Broadcast" in plan for plan in plans_of_passes] == [False, False, False]


def test_refinement_pass_does_not_recompute_earlier_passes(plans_of_passes):
    assert [plan.count("Join ") for plan in plans_of_passes] == [1, 1, 1]


def test_finest_keys_bound_worst_case_bucket_size(spark):
    bits = [bit for bit in range(64) if bit % 16 < 3] + [3]
    fingerprint_expr = " | ".join(
        f"shiftleft(shiftright(id, {source_bit}) & 1, {bit})"
        for source_bit, bit in enumerate(bits)
    )
    keyed_df = simhash.masked_keys(
        spark.range(2 ** len(bits)).selectExpr(f"{fingerprint_expr} AS fingerprint"),
        blocks=16,
    )
    assert (
        keyed_df.groupBy("key").count().selectExpr("max(count)").first()[0]
        == simhash.CROWD_SIZE
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        near_duplicate_groups(create_numbered_documents(spark, []), max_distance=4)


def test_grouping_handles_edge_case_rows_and_conflicting_columns(spark):
    groups = to_multiset(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        ),
        "doc_id",
        "component_id",
    )
    assert groups.total() == len(EDGE_CASE_ROWS)
    assert (groups[2, 0], groups[None, 0], groups[None, None], groups[100, 100]) == (
        1,
        1,
        1,
        3,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_prose(0, 5000)
    expected_rows = [
        (3, long_text),
        (5, generate_prose(1)),
        (5, generate_prose(2)),
        (None, generate_prose(3)),
        (8, None),
    ]
    duplicate_rows = [
        (4, long_text + " edited"),
        (None, long_text.upper()),
        (5, generate_prose(1)),
        (None, generate_prose(3)),
        (9, ""),
        *[(3, long_text)] * 9,
    ]
    docs = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )
    assert drop_near_duplicates(docs.limit(0)).columns == docs.columns
