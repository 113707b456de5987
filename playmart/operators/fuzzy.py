"""Fuzzy joins on numbers and strings, implemented as equi-joins and sorts with no false negatives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup


def assign_band(value_expr: str, tolerance: float) -> Column:
    """Return the index of the band that contains the value. Bands are ``2 * tolerance`` wide."""
    return F.expr(f"floor(({value_expr}) / {2 * tolerance}D)")


def explode_nearby_bands(value_expr: str, tolerance: float) -> Column:
    """Generate one row for each band within ``tolerance`` of the value."""
    lower = f"{value_expr} - {tolerance}D"
    upper = f"{value_expr} + {tolerance}D"
    return F.explode(
        F.sequence(assign_band(lower, tolerance), assign_band(upper, tolerance))
    )


def join_nearest_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float,
) -> DataFrame:
    """Join each probe to a few targets with the same key within ``tolerance``, including the nearest ones.

    Both sides have ``keys`` and ``value_col``; targets also have ``payload`` and are deduplicated to the minimum
    payload per key and value. The result has the probe's columns, ``distance`` and ``payload``. Both sides are
    sorted together and a probe is compared only with the previous and next target in each band, so a hot key
    yields no more pairs per probe than any other.
    """
    deduped = targets.groupBy(*keys, value_col).agg(
        F.expr(f"struct({value_col}, min(payload) AS payload) AS _target")
    )
    combined = probes.withColumn(
        "_band", explode_nearby_bands(value_col, tolerance)
    ).unionByName(
        deduped.withColumn("_band", assign_band(value_col, tolerance)),
        allowMissingColumns=True,
    )
    window_clause = f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)}, _band ORDER BY {value_col})"
    neighbours = combined.selectExpr(
        "*",
        f"array(lag(_target) {window_clause}, lead(_target) {window_clause}) AS _sides",
    )
    pairs = neighbours.filter("_target IS NULL").selectExpr(
        *probes.columns, "explode(_sides) AS _side"
    )
    distances = pairs.selectExpr(
        *probes.columns,
        f"abs(_side.{value_col} - {value_col}) AS distance",
        "_side.payload",
    )
    return distances.filter(f"distance <= {tolerance}D")


def join_within_edit_distance(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows with equal ``keys`` and a Levenshtein distance of at most ``max_edits``, returned as ``edits``.

    If a target is split into ``max_edits + 1`` segments, at least one must appear unchanged near its original position
    (Li et al., "Pass-Join", 2011). Segment hashes are part of the join key, so only strings that share a segment are
    compared. A pair that shares several segments appears several times.
    """
    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    probe_specs = [
        (segment_index, length_diff, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    target_specs = [(segment_index, 0, 0) for segment_index in range(max_edits + 1)]
    pairs = lookup(
        _explode_segment_hashes(probes, probe_col, max_edits + 1, probe_specs),
        _explode_segment_hashes(targets, target_col, max_edits + 1, target_specs),
        [*keys, "_piece"],
        "inner",
    )
    return (
        pairs.withColumn("edits", F.levenshtein(probe_col, target_col, max_edits))
        .filter("edits >= 0")
        .drop("_piece")
    )


def _explode_segment_hashes(
    df: DataFrame,
    text_col: str,
    num_segments: int,
    specs: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Explode each row into one segment hash (``_piece``) per (segment_index, length_diff, shift) spec.

    Each spec assumes that the text is ``length_diff`` characters longer than a target and contains that target's
    segment at the zero-based ``segment_index``, offset by ``shift`` characters.
    """
    with_length = df.selectExpr("*", f"bigint(length({text_col})) AS _length")
    exploded = with_length.selectExpr(
        "*",
        f"inline(array({', '.join(map(str, specs))})) AS (_number, _growth, _shift)",
    )
    start, end = (
        f"int((_length - _growth) * {index} div {num_segments})"
        for index in ("_number", "(_number + 1)")
    )
    hash_expr = f"xxhash64(_length - _growth, _number, substring({text_col}, {start} + _shift + 1, {end} - {start}))"
    return exploded.selectExpr(*df.columns, f"{hash_expr} AS _piece")
