"""Top-N selection, deduplication and row numbering."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.runtime import checkpoint

# monotonically_increasing_id() stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark optimizes this into a window group limit that runs before the shuffle, so each task emits at most
    ``n`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def min_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the smallest row by the non-key columns from left to right, nulls last."""
    return first_per_key(
        df,
        keys,
        [F.asc_nulls_last(column) for column in df.columns if column not in keys],
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_cols``. Null sorts below any value."""
    return first_per_key(df, keys, [F.struct(*order_cols).desc()])


def add_row_numbers(df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, following and preserving the current row order."""
    return add_row_numbers_and_count(df, output_col, after)[0]


def add_row_numbers_and_count(
    df: DataFrame, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of :func:`add_row_numbers` and its row count.

    ``row_number()`` over a whole table would run in a single task. Instead, rows are checkpointed with their
    position within their partition, which keeps the numbers stable even if executors are lost. Only one count
    per partition is collected, to compute the offsets.

    To number by a column, pass ``df.orderBy(...)``. Add tie-breaker columns to the sort, so that Spark can
    split rows with the same leading value across partitions.
    """
    partition_id = f"int(shiftright(_slot, {_POSITION_BITS}))"
    position = f"(_slot & {(1 << _POSITION_BITS) - 1})"
    indexed = checkpoint(df.withColumn("_slot", F.monotonically_increasing_id()))
    row_counts = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    partition_sizes = [
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    ]
    # Encoding the offsets as one string keeps them a single plan node, even with 100,000 partitions.
    offsets_csv = ",".join(
        map(str, itertools.accumulate(partition_sizes, initial=after + 1))
    )
    offsets = f"CAST(split('{offsets_csv}', ',') AS array<bigint>)"
    numbered = indexed.selectExpr(
        f"{offsets}[{partition_id}] + {position} AS {output_col}", "* EXCEPT (_slot)"
    )
    return numbered, sum(row_counts.values())
