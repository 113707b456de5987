"""Helpers for deriving columns from document text, regardless of the rest of the schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Item = TypeVar("Item")

# Treat null text as empty and replace invalid UTF-8 bytes with the Unicode replacement character.
CLEAN_TEXT_SQL = "coalesce(make_valid_utf8(text), '')"


def stash_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns by position to avoid collisions with intermediate columns, and add a cleaned ``text``."""
    return docs.selectExpr("*", CLEAN_TEXT_SQL).toDF(
        *_build_column_aliases(docs), "text"
    )


def restore_columns(
    stashed_df: DataFrame, docs: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the stashed columns of ``docs`` and append ``result_cols``, replacing columns of the same name."""
    replaced_cols = {column.lower() for column in result_cols}
    alias_to_name = {
        alias: name
        for alias, name in _build_column_aliases(docs).items()
        if name.lower() not in replaced_cols
    }
    return stashed_df.select(*alias_to_name, *result_cols).toDF(
        *alias_to_name.values(), *result_cols
    )


def get_stashed_name(docs: DataFrame, name: str) -> str:
    """Return the alias that :func:`stash_columns` assigns to a column of ``docs``."""
    return next(
        alias
        for alias, original_name in _build_column_aliases(docs).items()
        if original_name.lower() == name
    )


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add SQL expressions as columns that are evaluated exactly once per row.

    The optimizer may inline a plain projection into a downstream filter, or into a lambda where it would be
    re-evaluated for every array element. Wrapping the expressions in a generator prevents this.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def sample_texts(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts by hash, so duplicates and row order don't affect the result.

    The minimum hash in each of ``max_rows`` buckets is selected. Only the selected texts are shuffled.
    """
    hashed_df = docs.selectExpr(f"{CLEAN_TEXT_SQL} AS text").withColumn(
        "hash", F.xxhash64("text")
    )
    min_hashes_df = (
        hashed_df.groupBy(F.pmod("hash", F.lit(max_rows)))
        .agg(F.min("hash").alias("hash"))
        .select("hash")
    )
    return (
        hashed_df.join(F.broadcast(min_hashes_df), "hash", "left_semi")
        .select("text")
        .distinct()
    )


def map_text(func: Callable[[bytes], Any], return_type: pa.DataType) -> Column:
    """Apply ``func`` to the UTF-8 bytes of the ``text`` column using a batched Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))(
        F.expr(f"binary({CLEAN_TEXT_SQL})")
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _build_column_aliases(docs: DataFrame) -> dict[str, str]:
    return {f"_{position}": name for position, name in enumerate(docs.columns)}
