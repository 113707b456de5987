"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention cost is quadratic in document length, so full sequences can vary widely in compute time, and a
training step waits for the slowest one. Documents are hash-partitioned into pools of bounded size. Each pool is
a representative sample of the corpus, and is tokenised and packed by a single task. Heavily duplicated rows
would skew one pool, so they are counted before the shuffle and split into salted chunks.

``token_ids`` holds little-endian unsigned 32-bit integers in one binary value, which a loader can map directly.
"""

from __future__ import annotations

import functools
import heapq
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.frames import CLEAN_TEXT_SQL, batch_by_size
from playmart.llm.vocabulary import TOKEN_ID

POOL_BYTES = 4 * 2**20

# Per-row overhead in a pool, in addition to the text size.
_ROW_BYTES = 64
_POOLS_PER_TASK = 32
# Number of hash buckets used to detect skew. A heavily duplicated row shows up as an oversized bucket.
_CLASSES = 4096
_PIECES = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset"],
            pa.int64(),
        ),
        "cost": pa.float64(),
        "token_ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingOptions:
    """Sequence layout and cost model settings.

    A piece of n tokens costs ``linear_cost * n + quadratic_cost * n * n``. The defaults suit a transformer with
    hidden size 768, where attention costs as much as the rest of the model at 6 * 768 tokens. Gaps shorter than
    ``min_cut`` are padded instead of being filled by splitting a document.
    """

    capacity: int = 1024
    end_id: int = 0
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 768)
    min_cut: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.min_cut < 1:
            raise ValueError("capacity and min_cut must be positive")

    def cost(self, length: int) -> float:
        """Estimate the training cost of a piece of ``length`` tokens."""
        return self.linear_cost * length + self.quadratic_cost * length * length


class Placement(NamedTuple):
    """A document's token range, and the sequence and offset it is assigned to."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    encode: Callable[[str], list[int]],
    options: PackingOptions = PackingOptions(),
) -> DataFrame:
    """Tokenise each full text, append the end token, and return one row per piece of a packed sequence.

    A piece is (doc_id, doc_tokens, start, length, sequence_id, offset, cost, token_ids), and each token belongs
    to exactly one. The result is independent of row order and partitioning: ties are broken by id and text.
    A null or empty text produces only the end token. All rows are packed, including duplicates and rows with
    null ids. Other columns are dropped.
    """
    hashed_df, total_bytes = _prepare_packing_input(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_SQL} AS text")
    )
    num_pools = total_bytes // POOL_BYTES + 1
    num_partitions = min(
        num_pools,
        max(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            num_pools // _POOLS_PER_TASK,
        ),
    )
    pooled_df = hashed_df.selectExpr(
        f"int(pmod(hash, {num_pools})) AS pool", "doc_id", "text", "copies"
    )
    sorted_df = pooled_df.repartitionById(num_partitions, "pool").sortWithinPartitions(
        *pooled_df.columns
    )
    pack_pools = functools.partial(_pack_pools, encode=encode, options=options)
    return sorted_df.mapInArrow(pack_pools, from_arrow_schema(_PIECES))


def place(lengths: Sequence[int], options: PackingOptions) -> Iterator[Placement]:
    """Assign documents, longest first, to the lowest-cost sequence with enough free space.

    Starts with the minimum number of sequences that can hold all tokens. Documents are split every ``capacity``
    tokens. A piece that fits in no sequence is split to fill the largest gap, and the remainder is requeued.
    """
    capacity = options.capacity
    pending = [
        (-min(capacity, doc_length - start), doc_idx, start)
        for doc_idx, doc_length in enumerate(lengths)
        for start in range(0, doc_length, capacity)
    ]
    heapq.heapify(pending)
    num_sequences = -(-sum(lengths) // capacity)
    # Piece lengths never increase, so a sequence moved from `deferred` to `eligible` stays there until it gets a piece.
    eligible = [(0.0, 0, seq_idx) for seq_idx in range(num_sequences)]
    deferred: list[tuple[int, float, int]] = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        while deferred and deferred[0][0] + length <= capacity:
            used, cost, seq_idx = heapq.heappop(deferred)
            heapq.heappush(eligible, (cost, used, seq_idx))
        if eligible:
            cost, used, seq_idx = heapq.heappop(eligible)
        elif (gap := capacity - deferred[0][0]) >= options.min_cut:
            used, cost, seq_idx = heapq.heappop(deferred)
            heapq.heappush(pending, (gap - length, doc_idx, start + gap))
            length = gap
        else:
            cost, used, seq_idx, num_sequences = (
                0.0,
                0,
                num_sequences,
                num_sequences + 1,
            )
        yield Placement(doc_idx, start, length, seq_idx, used)
        heapq.heappush(deferred, (used + length, cost + options.cost(length), seq_idx))


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingOptions.capacity, pad_id: int = 0
) -> DataFrame:
    """Return (sequence_id, cost, lengths, token_ids) per padded sequence; ``lengths`` gives the attention boundaries."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("cost").alias("cost"), sorted_pieces.alias("pieces")
    )
    concat_sql = (
        "aggregate(pieces.token_ids, X'', (tokens, piece) -> concat(tokens, piece))"
    )
    pad_hex = np.array(pad_id, TOKEN_ID).tobytes().hex()
    padded_sql = f"rpad({concat_sql}, {capacity * TOKEN_ID.itemsize}, X'{pad_hex}')"
    return sequences_df.selectExpr(
        "sequence_id", "cost", "pieces.length AS lengths", f"{padded_sql} AS token_ids"
    )


def _prepare_packing_input(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return (doc_id, text, copies, hash) rows, with skewed duplicates grouped and salted, and the total input bytes."""
    row_bytes = F.octet_length("text") + _ROW_BYTES
    row_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_CLASSES))
    bucket_sizes = dict(docs.groupBy(row_bucket).agg(F.sum(row_bytes)).collect())
    total_bytes = sum(bucket_sizes.values())
    unsalted_df = docs.selectExpr("*", "1L AS copies", "xxhash64(doc_id, text) AS hash")
    skewed_buckets = [
        bucket
        for bucket, size in bucket_sizes.items()
        if size > 2 * (POOL_BYTES + total_bytes / _CLASSES)
    ]
    if not skewed_buckets:
        return unsalted_df, total_bytes
    counts_df = (
        docs.where(row_bucket.isin(skewed_buckets)).groupBy("doc_id", "text").count()
    )
    chunk_sizes_df = counts_df.withColumn("step", F.ceil(POOL_BYTES / row_bytes))
    salted_df = chunk_sizes_df.selectExpr(
        "*", "explode(sequence(0, count - 1, step)) AS dealt"
    ).selectExpr(
        "doc_id",
        "text",
        "least(step, count - dealt) AS copies",
        "xxhash64(doc_id, text, dealt) AS hash",
    )
    return (
        unsalted_df.where(~row_bucket.isin(skewed_buckets)).unionByName(salted_df),
        total_bytes,
    )


def _pack_pools(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[str], list[int]],
    options: PackingOptions,
) -> Iterator[pa.RecordBatch]:
    """Pack sorted (pool, doc_id, text, copies) rows. Oversized pools are processed in multiple chunks."""
    counted_rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    rows = (row for *row, copies in counted_rows for _ in range(copies))
    for pool, pool_rows in itertools.groupby(rows, lambda row: row[0]):
        base_sequence_id = pool << 32
        for chunk in batch_by_size(
            pool_rows, lambda row: len(row[2]) + _ROW_BYTES, 2 * POOL_BYTES
        ):
            tokens = [
                np.array([*encode(text), options.end_id], TOKEN_ID)
                for _, _, text in chunk
            ]
            pieces = [
                {
                    "doc_id": chunk[doc_idx][1],
                    "doc_tokens": len(tokens[doc_idx]),
                    "start": start,
                    "length": length,
                    "sequence_id": base_sequence_id + seq_idx,
                    "offset": offset,
                    "cost": options.cost(length),
                    "token_ids": tokens[doc_idx][start : start + length].tobytes(),
                }
                for doc_idx, start, length, seq_idx, offset in place(
                    list(map(len, tokens)), options
                )
            ]
            base_sequence_id = max(piece["sequence_id"] for piece in pieces) + 1
            yield pa.RecordBatch.from_pylist(pieces, _PIECES)
