"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Texts are split into pre-tokens (words) and dictionary-encoded per block of documents: each distinct word gets
   a dictionary index (slot), and each position stores its word's slot. Even the most frequent word is therefore
   shuffled only once per block.
2. Words are hash-partitioned into buckets. Each bucket encodes its words once across all blocks.
3. Token ids are joined back to their blocks and reassembled in position order.

The words for each (block, bucket) pair are shuffled as one compressed row, as are the resulting token ids. The
bucket count scales with the size of the distinct words, so these rows don't fragment as the corpus grows.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.frames import CLEAN_TEXT_SQL, batch_by_size
from playmart.llm.vocabulary import (
    SPLIT_PATTERN,
    TOKEN_ID,
    merge_bytes,
    make_word_splitter,
)
from playmart.runtime import materialize

# A run is a batch of about RUN_CHARS characters whose positions are stored in one row. A block's runs share slots.
RUN_CHARS = 2**20
RUNS_PER_BLOCK = 40
# Target memory size of each bucket's cache of distinct words.
BUCKET_BYTES = 128 * 2**20

# Per-document memory overhead, excluding the text, measured in characters.
_ROW_CHARS = 16
# Memory cost of a cached word: a fixed overhead plus, for each byte, the byte itself and at most one token id.
_WORD_BYTES = 200
_BYTES_PER_BYTE = 1 + TOKEN_ID.itemsize
# Size of the k-minimum-values (KMV) sketch, which estimates the total size of distinct words to within about 6%.
_SKETCH_WORDS = 256
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

_POSITIONS = {
    "doc_ids": pa.list_(pa.int64()),
    "word_counts": pa.binary(),
    "slot_at": pa.binary(),
}
_SKETCH = pa.list_(pa.struct({"hash": pa.float64(), "size": pa.int64()}))
_EXPLODED = pa.schema(
    {"block": pa.int64(), **_POSITIONS, "words": pa.binary(), "sketch": _SKETCH}
)
_BUNDLES = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "slot_steps": pa.binary(),
        "words": pa.binary(),
    }
)
_WORD_IDS = pa.schema(
    {
        "block": pa.int64(),
        "slot_steps": pa.binary(),
        "id_counts": pa.binary(),
        "ids": pa.binary(),
    }
)
_ENCODED = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32())}
)


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each full text into (doc_id, n_tokens, token_ids), encoding each ``pattern`` match independently.

    Returns one row per input row, even for null or duplicate document ids. A null or empty text has no
    tokens. Other columns are dropped.
    """
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_SQL} AS text")
    split_partition = functools.partial(_split_into_blocks, pattern=pattern)
    # Blocks depend on row order. Materialize them to keep slots and positions consistent across task retries.
    exploded_df = materialize(
        texts_df.mapInArrow(split_partition, from_arrow_schema(_EXPLODED))
    )

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_words(batches, ranks)

    buckets = max(
        4 * docs.sparkSession.sparkContext.defaultParallelism,
        _estimate_vocabulary_bytes(exploded_df) // BUCKET_BYTES,
    )
    words_df = exploded_df.where("words IS NOT NULL").select("block", "words")
    bucketed_df = words_df.mapInArrow(
        functools.partial(_bucket_words, buckets=buckets), from_arrow_schema(_BUNDLES)
    )
    by_bucket = bucketed_df.repartition(buckets, "bucket").groupBy("bucket")
    encoded_words_df = by_bucket.applyInArrow(
        encode_bucket, from_arrow_schema(_WORD_IDS)
    )
    positions_df = exploded_df.where("slot_at IS NOT NULL").select("block", *_POSITIONS)
    by_block = positions_df.unionByName(
        encoded_words_df, allowMissingColumns=True
    ).groupBy("block")
    return by_block.applyInArrow(_reassemble_documents, from_arrow_schema(_ENCODED))


def decode(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], name: str = "decoded"
) -> DataFrame:
    """Add a column of bytes decoded from ``token_ids``, or null if the ids are null or any is out of vocabulary.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is sent to every task. Looking up ids
    within the array preserves token order without a shuffle. Other columns pass through.
    """
    hex_by_id = {rank: token.hex() for token, rank in ranks.items()}
    # Individual tokens may not be valid UTF-8, so concatenate them as hex. A non-hex character makes the result null.
    lookup_sql = f"split('{','.join(hex_by_id.get(rank, '?') for rank in range(max(hex_by_id) + 1))}', ',')"
    decoded_sql = (
        f"unhex(array_join(transform(token_ids, id -> get({lookup_sql}, id)), '', '?'))"
    )
    return encoded_df.withColumn(name, F.expr(decoded_sql))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks, yielding each block's position rows and its row of distinct words."""
    split_words = make_word_splitter(pattern)
    docs = (
        (doc_id.as_py(), text.as_py())
        for batch in batches
        for doc_id, text in zip(*batch.columns)
    )
    runs = batch_by_size(docs, lambda doc: len(doc[1]) + _ROW_CHARS, RUN_CHARS)
    for block_id in itertools.count(TaskContext.get().partitionId() << 32):
        index_by_word = defaultdict(itertools.count().__next__)
        indexed_runs = []
        for run in itertools.islice(runs, RUNS_PER_BLOCK):
            indices_per_doc = [
                np.fromiter(map(index_by_word.__getitem__, split_words(text)), np.int32)
                for _, text in run
            ]
            indexed_runs.append(
                (
                    [doc_id for doc_id, _ in run],
                    list(map(len, indices_per_doc)),
                    np.concatenate(indices_per_doc),
                )
            )
        if not indexed_runs:
            return
        rows = _build_block_rows(
            indexed_runs, [word.encode() for word in index_by_word]
        )
        yield pa.RecordBatch.from_pylist(
            [{"block": block_id, **row} for row in rows], _EXPLODED
        )


def _build_block_rows(
    runs: list[tuple[list, list[int], np.ndarray]], words: list[bytes]
) -> Iterator[dict]:
    """Yield a block's rows. For compression, slots are ordered by descending frequency, then hash (bucket order)."""
    frequencies = sum(
        np.bincount(word_indices, minlength=len(words)) for _, _, word_indices in runs
    )
    hashes = _hash_words(words)
    index_by_slot = np.lexsort((hashes, -frequencies))
    slot_by_index = np.argsort(index_by_slot)
    for doc_ids, word_counts, word_indices in runs:
        yield {
            "doc_ids": doc_ids,
            "word_counts": _pack_varints(word_counts),
            "slot_at": _pack_varints(slot_by_index[word_indices]),
        }
    if words:
        sketch = [
            (hashes[index], len(words[index]))
            for index in np.argsort(hashes)[:_SKETCH_WORDS]
        ]
        yield {"words": _pack_words(words, index_by_slot), "sketch": sketch}


def _estimate_vocabulary_bytes(exploded_df: DataFrame) -> int:
    """Estimate the memory needed for all distinct words, using the sketch's largest hash as the sampling fraction."""
    sketch_df = (
        exploded_df.select(F.inline("sketch"))
        .distinct()
        .orderBy("hash")
        .limit(_SKETCH_WORDS)
    )
    sample_fraction = f"if(count(*) < {_SKETCH_WORDS}, 1, max(hash))"
    return int(
        sketch_df.selectExpr(
            f"sum({_WORD_BYTES} + {_BYTES_PER_BYTE} * size) / {sample_fraction}"
        ).first()[0]
        or 0
    )


def _bucket_words(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's words into buckets, along with their delta-encoded slots."""
    for block_id, packed in (row for batch in batches for row in zip(*batch.columns)):
        words = _unpack_words(packed.as_py())
        word_buckets = (_hash_words(words) * buckets).astype(np.int32)
        bucket_ids, bucket_sizes = np.unique(word_buckets, return_counts=True)
        slot_groups = np.split(
            np.argsort(word_buckets, kind="stable"), np.cumsum(bucket_sizes)[:-1]
        )
        slot_deltas = [
            _pack_varints(np.diff(slots, prepend=0)) for slots in slot_groups
        ]
        packed_words = [_pack_words(words, slots) for slots in slot_groups]
        yield pa.record_batch(
            [
                pa.repeat(block_id, len(bucket_ids)),
                bucket_ids,
                slot_deltas,
                packed_words,
            ],
            schema=_BUNDLES,
        )


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Replace the words in one bucket's rows with their token ids."""

    @functools.cache
    def encode_word(word: bytes) -> bytes:
        return np.array(merge_bytes(word, ranks), TOKEN_ID).tobytes()

    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            encoded_words = list(map(encode_word, _unpack_words(row.pop("words"))))
            row["id_counts"] = _pack_varints(
                [len(ids) // TOKEN_ID.itemsize for ids in encoded_words]
            )
            row["ids"] = _pack_varints(np.frombuffer(b"".join(encoded_words), TOKEN_ID))
        yield pa.RecordBatch.from_pylist(rows, _WORD_IDS)


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reassemble a block's documents from its word positions and token ids, unpacking one run at a time."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    runs = [row for row in rows if row["slot_at"]]
    encoded_rows = [row for row in rows if row["ids"]]
    slots = _concat_token_ids(
        np.cumsum(_unpack_varints(row["slot_steps"])) for row in encoded_rows
    )
    id_counts = _concat_token_ids(
        _unpack_varints(row["id_counts"]) for row in encoded_rows
    )
    ids = pa.ListArray.from_arrays(
        _sizes_to_offsets(id_counts),
        _concat_token_ids(_unpack_varints(row["ids"]) for row in encoded_rows),
    )
    ids_by_slot = ids.take(np.argsort(slots))

    for run in runs:
        ids_by_position = ids_by_slot.take(_unpack_varints(run["slot_at"]))
        doc_offsets = ids_by_position.offsets.to_numpy()[
            _sizes_to_offsets(_unpack_varints(run["word_counts"]))
        ]
        token_ids = pa.ListArray.from_arrays(
            doc_offsets, ids_by_position.values.view(pa.int32())
        )
        yield pa.record_batch(
            [run["doc_ids"], np.diff(doc_offsets).tolist(), token_ids], schema=_ENCODED
        )


def _hash_words(words: list[bytes]) -> np.ndarray:
    """Hash each word to a float in [0, 1)."""
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> 11
    ) / 2**53


def _pack_words(words: list[bytes], indices: np.ndarray) -> bytes:
    return zstandard.compress(_SEPARATOR.join(map(words.__getitem__, indices.tolist())))


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(_SEPARATOR)


def _pack_varints(values: Iterable[int]) -> bytes:
    """Compress integers as a count followed by varints in byte planes: all first bytes, then all second bytes, etc."""
    remaining = np.asarray(values, TOKEN_ID)
    planes = [len(remaining).to_bytes(4)]
    while len(remaining):
        continuation_mask = remaining > 0x7F
        planes.append(
            (
                remaining.astype(np.uint8) | continuation_mask.view(np.uint8) << 7
            ).tobytes()
        )
        remaining = remaining[continuation_mask] >> 7
    return zstandard.compress(b"".join(planes))


def _unpack_varints(packed: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return _decode_varints(data[4:], int.from_bytes(data[:4]))


def _decode_varints(planes: np.ndarray, count: int) -> np.ndarray:
    values = (planes[:count] & 0x7F).astype(TOKEN_ID)
    continuation_indices = np.flatnonzero(planes[:count] > 0x7F)
    if len(continuation_indices):
        values[continuation_indices] |= (
            _decode_varints(planes[count:], len(continuation_indices)) << 7
        )
    return values


def _concat_token_ids(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, TOKEN_ID), *arrays])


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.insert(np.cumsum(sizes, dtype=np.int32), 0, 0)
