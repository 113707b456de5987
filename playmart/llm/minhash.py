"""Compact document fingerprints using one-permutation MinHash, computed in SQL without a shuffle.

Each shingle is hashed once and binned by the leading bits of its hash (Li, Owen and Zhang, 2012). Empty bins are
filled by optimal densification: each copies the first non-empty bin in its own random probe sequence (Shrivastava,
2017). Only the lowest bits of each bin's minimum are stored (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)

_NUM_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins`` values of ``bits`` bits each, packed into longs (64 bytes by default)."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill a long, with at most 16 bits"
            )

    def fingerprint(
        self, docs: DataFrame, output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of each document's full text as an array of longs.

        Text is lowercased and split on ASCII whitespace. Text shorter than a shingle forms a single shingle, so
        null, empty and blank texts share a fingerprint. Rows are processed independently. Other columns pass
        through unchanged, including nulls, except that an existing ``output_col`` is replaced.
        """
        bins_per_long = 64 // self.bits
        packed_sql = f"""transform(sequence(1, {self.bins}, {bins_per_long}), first -> aggregate(
            slice(dense, first, {bins_per_long}), 0L,
            (bits, next) -> shiftleft(bits, {self.bits}) | next & {(1 << self.bits) - 1}))"""
        df = with_columns_evaluated_once(
            self._densified(self._binned(self._hashed(stash_columns(docs)))),
            packed=packed_sql,
        )
        return restore_columns(
            df.withColumn(output_col, F.col("packed")), docs, [output_col]
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their fingerprints; null if either is null.

        Corrects for collisions, since different minima share their stored bits with probability ``1 / 2 ** bits``.
        """
        lowest_bits = sum(1 << position for position in range(0, 64, self.bits))
        mask = int.from_bytes(lowest_bits.to_bytes(8), signed=True)

        def count_mismatched_bins(x: Column, y: Column) -> Column:
            mismatch_bits = xor_bits = x.bitwiseXOR(y)
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(
                    F.shiftrightunsigned(xor_bits, shift)
                )
            return F.bit_count(mismatch_bits.bitwiseAND(F.lit(mask)))

        num_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda total, count: total + count,
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    @property
    def _value_bits(self) -> int:
        return 65 - self.bins.bit_length()

    def _hashed(self, df: DataFrame) -> DataFrame:
        """Add ``shingles``, an array of shingle hashes. Words are hashed first so that each is read only once."""
        df = with_columns_evaluated_once(
            df,
            words=r"transform(regexp_extract_all(lower(text), r'\S+', 0), word -> xxhash64(word))",
        )
        word_hashes_sql = ", ".join(
            f"get(words, start + {offset})" for offset in range(self.shingle_words)
        )
        starts_sql = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        return with_columns_evaluated_once(
            df,
            shingles=f"transform({starts_sql}, start -> xxhash64({word_hashes_sql}))",
        )

    def _binned(self, df: DataFrame) -> DataFrame:
        """Add ``minima``, the minimum hash in each bin, with nulls for empty bins.

        Sorting groups the hashes by bin. Each bin's maximum possible value is added as a sentinel to detect empty bins.
        """
        shift = self._value_bits
        max_value = (1 << self._value_bits) - 1
        sentinels_sql = f"transform(sequence(0L, {self.bins - 1}), bin -> shiftleft(bin, {shift}) | {max_value})"
        df = with_columns_evaluated_once(
            with_columns_evaluated_once(df, limits=sentinels_sql),
            hashes="sort_array(concat(shingles, limits))",
        )
        bin_minima_sql = f"filter(hashes, (value, i) -> i = 0 OR shiftright(value ^ hashes[i - 1], {shift}) <> 0)"
        return with_columns_evaluated_once(
            df,
            minima=f"transform({bin_minima_sql}, value -> if(value & {max_value} = {max_value}, NULL, value))",
        )

    def _densified(self, df: DataFrame) -> DataFrame:
        """Add ``dense``, the minima with every empty bin filled.

        SQL cannot loop, so if all probes miss, fall back to the non-empty bin ranked first by a hash of both bin indices.
        Copied minima are rehashed; otherwise one collision between two short texts would repeat in every bin it fills.
        """
        probes_sql = ", ".join(
            f"minima[int(xxhash64(bin, {attempt}) & {self.bins - 1})]"
            for attempt in range(_NUM_PROBES)
        )
        fallback_sql = f"""array_min(transform(filled, value ->
            struct(xxhash64(bin, shiftright(value, {self._value_bits})) AS rank, value AS value))).value"""
        dense_sql = f"transform(minima, (own, bin) -> coalesce(own, xxhash64(bin, coalesce({probes_sql}, {fallback_sql}))))"
        return with_columns_evaluated_once(
            with_columns_evaluated_once(df, filled="array_compact(minima)"),
            dense=dense_sql,
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""
        )
    )
