"""Near-duplicate detection using SimHash (Charikar, 2002), with Golay-code fuzzy hashing for candidate generation.

Only distinct fingerprints are compared, so exact duplicates count once. Large groups of near-duplicates produce
oversized buckets, whose members are rebucketed with progressively finer keys until at most 4,096 fingerprints can
share one. This bounds the work per fingerprint without missing any edge, and a task compares at most two slices of a
bucket at a time.
"""

from __future__ import annotations

import functools
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import map_text
from playmart.llm.golay import MAX_DISTANCE, fuzzy_keys
from playmart.operators.graphs import connected_components
from playmart.operators.joins import repartition_for_join, lookup, union_all
from playmart.operators.ranking import first_per_key
from playmart.runtime import materialize, materialize_with_metric

HASH_SEED = 42
# Larger buckets are split into slices of about this many fingerprints.
SLICE_SIZE = 512
# Buckets above this size skip cross-slice comparisons. Their members are rebucketed with finer keys instead.
CROWD_SIZE = 4096

_HASHES_AT_ONCE = 2**16
_LINKS_AT_ONCE = 2**19


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the text's fingerprint as a signed long: the bits set in more than half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than ``shingle_words`` forms a
    single shingle, and text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each document, based on its full text.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    doc_id in the connected component, or null if all its ids are null. Returns one row per input row, including
    duplicates. Null and empty texts have fingerprint zero and are matched like any other. Other columns are dropped.
    """
    members = _with_component_root(
        docs.select("doc_id", _fingerprint(shingle_words)), max_distance
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all columns unchanged.

    Keeps the smallest doc_id, nulls last. Ties, including duplicate rows, are resolved by row hash.
    """
    keyed_docs = docs.selectExpr(
        "struct(*) AS document",
        "text",
        "doc_id IS NULL AS lacks_id",
        "coalesce(doc_id, 0) AS id",
        "xxhash64(to_json(struct(*))) AS row_hash",
    )
    key_columns = ["lacks_id", "id", "row_hash"]
    members = _with_component_root(
        keyed_docs.select(*key_columns, _fingerprint(shingle_words)), max_distance
    )
    canonical_keys = (
        members.groupBy("root")
        .agg(F.min(F.struct(*key_columns)).alias("first"))
        .select("first.*")
    )
    deduplicated = first_per_key(keyed_docs.drop("text"), key_columns, ["row_hash"])
    return deduplicated.join(canonical_keys, key_columns, "left_semi").select(
        "document.*"
    )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (source, target) edges spanning each connected component of similar ``fingerprint`` values.

    Fingerprints that share a fuzzy key are compared by Hamming distance. Both endpoints of an edge in an oversized
    bucket are rebucketed by :func:`masked_keys` and compared there. Each task emits a star graph per component it
    finds instead of every matching pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the fuzzy keys cover distances from 0 to {MAX_DISTANCE}")
    verify = functools.partial(_verify_candidates, max_distance=max_distance)
    pending, edge_dfs = fingerprints, []
    for key_fn, max_bucket_size in (
        (fuzzy_keys, CROWD_SIZE),
        (functools.partial(masked_keys, blocks=8), CROWD_SIZE),
        (functools.partial(masked_keys, blocks=16), sys.maxsize),
    ):
        keyed = key_fn(
            repartition_for_join(
                pending.select("fingerprint").distinct(), [F.xxhash64("fingerprint")]
            )
        )
        # Force a sort-merge join: Spark estimates size from the unexploded fingerprints and would broadcast either side.
        bucket_sizes = keyed.groupBy("key").count().filter("count > 1").hint("merge")
        slice_pairs = _meetings(
            lookup(keyed, bucket_sizes, ["key"], "inner"),
            F.col("count") > max_bucket_size,
        )
        verified = slice_pairs.mapInArrow(verify, "source bigint, target bigint")
        # A retried task may emit different star edges for the same components. Materialize to avoid mixing attempts.
        results, overflow_count = materialize_with_metric(
            verified, "count_if(target IS NULL)"
        )
        edge_dfs.append(results.filter("target IS NOT NULL"))
        if not overflow_count:
            break
        pending = results.filter("target IS NULL").selectExpr("source AS fingerprint")
    return union_all(edge_dfs)


def masked_keys(fingerprints: DataFrame, blocks: int) -> DataFrame:
    """Return a (key, fingerprint) row for each way to mask 3 of a fingerprint's ``blocks`` interleaved bit blocks.

    Three differing bits span at most three blocks, so similar fingerprints share a key. Fingerprints sharing a key
    differ only in the masked bits: 16 blocks give 12 masked bits, so at most 4,096 fingerprints per key.
    """
    block_masks = [
        sum(1 << bit for bit in range(block, 64, blocks)) for block in range(blocks)
    ]
    masks = np.array(
        list(map(sum, itertools.combinations(block_masks, MAX_DISTANCE))), np.uint64
    ).view(np.int64)
    masks_sql = f"CAST(split('{','.join(map(str, masks))}', ',') AS array<bigint>)"
    exploded = fingerprints.selectExpr("fingerprint", f"explode({masks_sql}) AS blank")
    return exploded.selectExpr(
        "xxhash64(blank, fingerprint & ~blank) AS key", "fingerprint"
    )


def _meetings(members: DataFrame, is_crowded: Column) -> DataFrame:
    """Group (key, fingerprint) rows with a per-key ``count`` into comparisons of one or two ``slices`` each."""
    sliced = members.withColumn(
        "slice", F.expr(f"pmod(xxhash64(key, fingerprint), ceil(count / {SLICE_SIZE}))")
    )
    slices = sliced.groupBy("key", "slice", "count").agg(
        F.collect_list("fingerprint").alias("members")
    )
    # Pair each slice with every slice in its bucket, or only with itself if the bucket is oversized.
    # The pairs are distributed across all tasks.
    other_ids = F.when(is_crowded, F.array("slice")).otherwise(
        F.expr(f"sequence(0, ceil(count / {SLICE_SIZE}) - 1)")
    )
    replicated = slices.withColumn("other", F.explode(other_ids))
    slice_pairs = replicated.groupBy(
        "key", "count", F.least("slice", "other"), F.greatest("slice", "other")
    )
    return slice_pairs.agg(F.collect_list("members").alias("slices")).select(
        is_crowded.alias("is_crowded"), "slices"
    )


def _fingerprint(shingle_words: int) -> Column:
    return map_text(
        functools.partial(simhash, shingle_words=shingle_words), pa.int64()
    ).alias("fingerprint")


def _with_component_root(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component."""
    df = materialize(fingerprints)
    roots = connected_components(
        build_spanning_edges(df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup(df, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield star edges for pairs within ``max_distance``, and a null-target row per member of an oversized bucket."""

    def find_edges(slices: pa.ListArray) -> np.ndarray:
        left = slices[0].values.to_numpy()
        right = slices[-1].values.to_numpy()
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        left_idx, right_idx = np.nonzero((distances > 0) & (distances <= max_distance))
        return np.stack([left[left_idx], right[right_idx]], axis=1)

    edge_buffer, edge_count = [], 0
    for batch in batches:
        overflow = (
            batch["slices"].filter(batch["is_crowded"]).flatten().flatten().unique()
        )
        yield pa.record_batch(
            {"source": overflow, "target": pa.nulls(len(overflow), pa.int64())}
        )
        for edges in filter(
            len, (find_edges(slice_pair.values) for slice_pair in batch["slices"])
        ):
            edge_buffer.append(edges)
            edge_count += len(edges)
            if edge_count >= _LINKS_AT_ONCE:
                yield _to_star_edges(np.concatenate(edge_buffer))
                edge_buffer, edge_count = [], 0
    if edge_buffer:
        yield _to_star_edges(np.concatenate(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its connected component."""
    nodes, endpoint_idx = np.unique(edges, return_inverse=True)
    src, dst = endpoint_idx.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while np.any(root[src] != root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while np.any(root != root[root]):
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"source": nodes[is_non_root], "target": nodes[root][is_non_root]}
    )
