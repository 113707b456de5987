"""Set similarity join that uses prefix filtering instead of comparing all pairs.

Each set is sorted by ascending element frequency, so two similar sets must share an element in their
prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A very common
element sorts last and generates no candidate pairs, whereas it would skew the buckets of a MinHash join.
Every filter is a necessary condition for similarity, so there are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import repartition_for_join, lookup
from playmart.operators.sequences import with_position
from playmart.runtime import materialize

# Number of 64-bit words in each set's bitmap. A differing bit implies an element that is in only one of two sets.
_BITMAP_WORDS = 4
# Row count above which an element's owners, or an owner's elements, are split across tasks.
BLOCK_ROWS = 4096


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    element_col: str,
    min_jaccard: Fraction,
    min_size: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find pairs of owners whose sets have at least ``min_size`` elements and ``min_jaccard`` similarity.

    The output columns are owner, other_owner (the greater of the two), shared and jaccard.
    """
    memberships = df.selectExpr(f"{owner_col} AS owner", f"{element_col} AS element")
    ranked = materialize(_rank_elements(memberships, min_size, block_rows))
    candidates = _generate_candidate_pairs(ranked, min_jaccard, block_rows)

    elements = ranked.select("owner", "element")
    smaller_elements = lookup(
        candidates, elements.toDF("smaller", "element"), ["smaller"], "inner"
    )
    shared_elements = lookup(
        smaller_elements,
        elements.toDF("larger", "element"),
        ["larger", "element"],
        "left_semi",
    )
    overlap_counts = shared_elements.groupBy("smaller", "larger", "sizes").agg(
        F.count("*").alias("shared")
    )
    return overlap_counts.filter(
        _min_ratio_sql("shared", min_jaccard, "sizes - shared")
    ).selectExpr(
        "least(smaller, larger) AS owner",
        "greatest(smaller, larger) AS other_owner",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def _rank_elements(memberships: DataFrame, min_size: int, block_rows: int) -> DataFrame:
    """Return each owner's distinct elements with their frequency and position, plus the set's size and bitmap."""
    elements = materialize(memberships.distinct())
    bit_index = f"pmod(hash(element), {64 * _BITMAP_WORDS})"
    bitmap = [
        F.expr(
            f"bit_or(if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)) AS bits{word}"
        )
        for word in range(_BITMAP_WORDS)
    ]
    set_stats = (
        elements.groupBy("owner")
        .agg(F.count("*").alias("size"), *bitmap)
        .filter(f"size >= {min_size}")
    )
    frequencies = elements.groupBy("element").agg(F.count("*").alias("frequency"))
    enriched = lookup(
        lookup(elements, frequencies, ["element"], "inner"),
        set_stats,
        ["owner"],
        "inner",
    )

    # Hash elements of equal frequency into buckets, so that a very large set is split into many slices.
    bucketed = enriched.selectExpr("*", "pmod(xxhash64(element), 64) AS lot")
    slice_by = F.expr(f"if(size > {block_rows}, frequency * 64 + lot, 0)")
    return with_position(
        bucketed, ["owner"], ["frequency", "lot", "element"], slice_by
    ).drop("lot")


def _generate_candidate_pairs(
    ranked: DataFrame, min_jaccard: Fraction, block_rows: int
) -> DataFrame:
    """Return distinct (smaller, larger) owner pairs that pass all filters, with their total set size as ``sizes``."""
    # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
    min_overlap = min_jaccard / (1 + min_jaccard)
    elements = ranked.selectExpr(
        "*",
        "size - position + 1 AS remaining",
        f"ceil(frequency / {block_rows}) AS blocks",
    )
    larger = elements.filter(
        _min_ratio_sql("remaining", min_jaccard, "size")
    ).selectExpr("*", "pmod(xxhash64(owner), blocks) AS block")
    smaller = elements.filter(
        _min_ratio_sql("remaining", 2 * min_overlap, "size")
    ).selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block")
    hamming_distance = " + ".join(
        f"bit_count(s.bits{word} ^ l.bits{word})" for word in range(_BITMAP_WORDS)
    )
    filters = [
        "(s.size < l.size OR s.size = l.size AND s.owner < l.owner)",
        _min_ratio_sql(
            "least(s.remaining, l.remaining)", min_overlap, "s.size + l.size"
        ),
        _min_ratio_sql(
            f"s.size + l.size - ({hamming_distance})",
            2 * min_overlap,
            "s.size + l.size",
        ),
    ]
    joined = (
        repartition_for_join(larger, ["element", "block"])
        .alias("l")
        .join(smaller.alias("s"), ["element", "block"])
    )
    pairs = joined.filter(" AND ".join(filters))
    return pairs.selectExpr(
        "s.owner AS smaller", "l.owner AS larger", "s.size + l.size AS sizes"
    ).distinct()


def _min_ratio_sql(part: str, min_ratio: Fraction, total: str) -> str:
    """Build SQL for ``part >= min_ratio * total`` in integer arithmetic, to avoid rounding errors at the threshold."""
    return f"({part}) * {min_ratio.denominator} >= ({total}) * {min_ratio.numerator}"
