"""Fuzzy hashing with the binary Golay code: 64-bit fingerprints within Hamming distance 3 share a bucket key.

The Golay code is a perfect code: each 23-bit word is within 3 bits of exactly one of its 4,096 codewords. A word's
nearby codewords are found by decoding the word and its single-bit flips; there are either one or six. Words up to
2 bits apart have a common neighbor and therefore share a nearby codeword.

A codeword index has only 12 bits, which would produce oversized buckets on a large corpus. Fingerprints are therefore
split into three segments, and each key spans several. By the pigeonhole principle, 3 bit errors leave two cases:

- One segment has no errors and the next has at most 2. The key combines the first's bits and a codeword near the second.
- Every segment has exactly one error. The key combines a nearby codeword from each segment. Of two words one bit apart,
  one has even parity. That word only needs to emit its own codeword, which is among the other's nearby codewords.

This yields about 48 keys per fingerprint, each 33 to 36 bits long.
"""

from __future__ import annotations

import functools
import itertools
import json

from pyspark.sql import DataFrame

from playmart.llm.frames import with_columns_evaluated_once

MAX_DISTANCE = 3
WORD_BITS = 23

_CHECK_BITS = 11
_INDEX_BITS = WORD_BITS - _CHECK_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def syndrome(word: int) -> int:
    """Return the remainder of ``word`` modulo the generator polynomial, which is 0 for a codeword."""
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@functools.cache
def corrections() -> list[list[int]]:
    """Build a lookup table from syndrome to the XOR masks for nearby codewords, the word's own codeword first."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    errors = (
        sum(flipped)
        for weight in range(4)
        for flipped in itertools.combinations(bit_masks, weight)
    )
    error_by_syndrome = {syndrome(error): error for error in errors}
    syndrome_by_flip = {flip: syndrome(flip) for flip in [0, *bit_masks]}
    return [
        list(
            dict.fromkeys(
                flip ^ error_by_syndrome[word_syndrome ^ flip_syndrome]
                for flip, flip_syndrome in syndrome_by_flip.items()
            )
        )
        for word_syndrome in range(1 << _CHECK_BITS)
    ]


def fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode each ``fingerprint`` into one (key, fingerprint) row per bucket key."""
    segment_exprs = {
        f"segment{i}": f"shiftrightunsigned(fingerprint, {offset}) & {(1 << width) - 1}"
        for i, (offset, width) in enumerate(_SEGMENTS)
    }
    codeword_exprs = {
        f"near{i}": _nearby_codeword_indices(segment)
        for i, segment in enumerate(segment_exprs)
    }
    exact_segment_keys = (
        f"transform(near{(i + 1) % 3}, c -> {i << 3 * _INDEX_BITS}L | shiftleft(segment{i}, {_INDEX_BITS}) | c)"
        for i in range(3)
    )
    first, second, third = (
        f"if(bit_count(segment{i}) % 2 = 0, slice(near{i}, 1, 1), near{i})"
        for i in range(3)
    )
    codeword_only_keys = f"""flatten(transform({first}, a -> flatten(transform({second}, b -> transform({third}, c ->
        {3 << 3 * _INDEX_BITS}L | shiftleft(a, {2 * _INDEX_BITS}) | shiftleft(b, {_INDEX_BITS}) | c)))))"""
    decoded_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            fingerprints.select("fingerprint"), **segment_exprs
        ),
        **codeword_exprs,
    )
    return decoded_df.selectExpr(
        f"explode(concat({', '.join(exact_segment_keys)}, {codeword_only_keys})) AS key",
        "fingerprint",
    )


def _nearby_codeword_indices(word: str) -> str:
    """Build a SQL expression for the indices (upper 12 bits) of the codewords near ``word``."""
    parity_masks = [
        sum(
            1 << position
            for position in range(WORD_BITS)
            if syndrome(1 << position) >> bit & 1
        )
        for bit in range(_CHECK_BITS)
    ]
    syndrome_sql = " | ".join(
        f"shiftleft(bit_count({word} & {mask}) & 1, {bit})"
        for bit, mask in enumerate(parity_masks)
    )
    lookup_json = json.dumps(
        [[mask >> _CHECK_BITS for mask in xor_masks] for xor_masks in corrections()]
    )
    index_masks_sql = f"from_json('{lookup_json}', 'array<array<int>>')[{syndrome_sql}]"
    return f"transform({index_masks_sql}, flips -> shiftright({word}, {_CHECK_BITS}) ^ flips)"
