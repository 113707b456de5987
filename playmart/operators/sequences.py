"""Skew-resistant window computations that never process a key's entire history in one task.

A window partitioned only by key would do that, so each history is split into slices, typically hours. One
window runs within each slice, and a second runs over one or two summary rows per slice to carry state
across slice boundaries. With at most one row per millisecond, a task receives no more than 3.6 million rows
of a hot key for one hour, or two summary rows per hour, regardless of table size.

``slice_by`` must be non-decreasing in the sort order, and keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.instants import period_no
from playmart.runtime import materialize


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: str, slice_by: Column, column: str
) -> DataFrame:
    """Add ``previous``, the lag of ``column`` per key (null in the first row). ``order_by`` must be unique per key."""
    slice_window = Window.partitionBy(*keys, slice_by).orderBy(order_by)
    flagged = df.withColumns(
        {
            "previous": F.lag(column).over(slice_window),
            "_first": F.lag(order_by).over(slice_window).isNull(),
            "_last": F.lead(order_by).over(slice_window).isNull(),
        }
    )
    bounds = flagged.filter("_first OR _last")
    starts = bounds.withColumn(
        "previous", F.lag(column).over(Window.partitionBy(*keys).orderBy(order_by))
    ).filter("_first")
    return flagged.filter("NOT _first").unionByName(starts).drop("_first", "_last")


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    sliced = df.withColumn("_slice", slice_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced.groupBy(*keys, "_slice").agg(
        F.sum(F.count("*")).over(preceding_slices).alias("_offset")
    )
    ranked = sliced.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order_by)),
    )
    joined = ranked.join(
        offsets.filter("_offset IS NOT NULL"), [*keys, "_slice"], "left"
    )
    return joined.withColumn(
        "position", F.expr("position + coalesce(_offset, 0)")
    ).drop("_slice", "_offset")


def compute_periods(
    df: DataFrame, keys: Sequence[str], order_by: str, slice_by: Column, column: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``column`` value into one period (gaps and islands).

    ``order_by`` must be unique per key. Returns the keys, ``column``, a 1-based ``period_no``, the row count as
    ``size``, the first ``order_by`` value as ``start``, and ``next_start``, which is null for the last period.
    """
    runs = materialize(
        _compute_slice_runs(df.withColumn("_slice", slice_by), keys, order_by, column)
    )
    runs_with_offsets = runs.join(
        _compute_period_offsets(runs, keys, column), [*keys, "_slice"]
    )
    # Emit each run twice: once for its own period, and once to supply the previous period's next_start.
    exploded = runs_with_offsets.selectExpr("*", "explode(array(true, false)) AS _own")
    return (
        exploded.groupBy(
            *keys, F.expr("int(_offset + _run - int(NOT _own)) AS period_no")
        )
        .agg(
            F.expr(f"max({column}) FILTER (WHERE _own) AS {column}"),
            F.expr("sum(size) FILTER (WHERE _own) AS size"),
            F.expr("min(start) FILTER (WHERE _own) AS start"),
            F.expr("min(start) FILTER (WHERE NOT _own) AS next_start"),
        )
        .filter("period_no > 0")
    )


def _compute_slice_runs(
    sliced: DataFrame, keys: Sequence[str], order_by: str, column: str
) -> DataFrame:
    """Return the runs of equal values in each slice, with a 1-based ``_run`` number, ``start`` and ``size``."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_by)
    return (
        sliced.withColumn(
            "_changes",
            ~F.lag(F.struct(column)).over(slice_window).eqNullSafe(F.struct(column)),
        )
        .withColumn(
            "_run",
            F.count_if("_changes").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_slice", "_run", column)
        .agg(F.min(order_by).alias("start"), F.count("*").alias("size"))
    )


def _compute_period_offsets(
    runs: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute each slice's ``_offset``, the number of periods that ended before its first run."""
    slices = runs.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_runs"),
        F.expr(f"min_by(struct({column}), _run) AS _opening"),
        F.expr(f"max_by(struct({column}), _run) AS _closing"),
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice)"
    flagged = slices.selectExpr(
        "*", f"lag(_closing) {over_clause} <=> _opening AS _continues"
    )
    return flagged.selectExpr(
        *keys,
        "_slice",
        f"sum(_runs - int(_continues)) {over_clause} - _runs AS _offset",
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_ms: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's [``first_ms``, ``last_ms``] intervals that overlap or are at most ``gap_ms`` apart.

    The columns in ``sum_cols`` are summed. Intervals that start in the same ``gap_ms``-wide slice always
    merge, so they are pre-aggregated to one row per slice before the window runs.
    """
    aggregations = [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        *(F.sum(column).alias(column) for column in sum_cols),
    ]
    key_window = Window.partitionBy(*keys).orderBy("first_ms")
    return (
        intervals.groupBy(*keys, period_no("first_ms", gap_ms).alias("_slice"))
        .agg(*aggregations)
        .withColumn(
            "_reach",
            F.max("last_ms").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "_span", F.expr(f"count_if(first_ms - _reach > {gap_ms})").over(key_window)
        )
        .groupBy(*keys, "_span")
        .agg(*aggregations)
        .drop("_span")
    )


def count_concurrent_intervals(intervals: DataFrame, slice_ms: int) -> DataFrame:
    """Count the intervals that ``started`` and that are ``running`` at each distinct start time ``at_ms``.

    An interval covers ``first_ms`` to ``last_ms`` inclusive. It is replicated to every slice it overlaps,
    so each slice computes its running count independently and no global window is needed.
    """
    overlapping_slices = F.explode(
        F.sequence(period_no("first_ms", slice_ms), period_no("last_ms", slice_ms))
    )
    deltas = intervals.withColumn("_slice", overlapping_slices).selectExpr(
        "_slice",
        f"""stack(2,
            greatest(first_ms, _slice * {slice_ms}), 1, int(first_ms >= _slice * {slice_ms}),
            least(last_ms + 1, (_slice + 1) * {slice_ms}), -1, 0
        ) AS (at_ms, change, started)""",
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("at_ms")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts = deltas.groupBy("_slice", "at_ms").agg(
        F.sum("started").alias("started"),
        F.sum(F.sum("change")).over(running_window).alias("running"),
    )
    return counts.filter("started > 0").drop("_slice")
