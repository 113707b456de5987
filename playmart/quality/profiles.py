"""Column profiling for staging tables and schema drift detection for raw JSON records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import quoted
from playmart.operators.joins import union_all
from playmart.sources.json_records import JsonSource, explode_json_keys

# Values are unpivoted into one of three typed columns (slots), so that numbers are compared numerically.
_SLOT_TYPES = {"text": "string", "whole": "bigint", "real": "double"}
_NUMBER_SLOTS = {"int": "whole", "bigint": "whole", "float": "real", "double": "real"}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency."""
    return union_all(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    # Add a zero-count row per column so that an empty table's columns still appear in the result.
    zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "true", "0"
    )
    by_column = _count_values(df).union(zero_counts).groupBy("column_no")
    profiles = by_column.agg(
        F.sum("holders").alias("row_count"),
        F.expr("sum(if(is_null, holders, 0)) AS null_count"),
        F.expr("count_if(NOT is_null) AS distinct_values"),
        F.expr("max(if(is_null, 0, holders)) AS top_value_rows"),
    )
    column_name_expr = (
        f"array({', '.join(map(quoted, df.columns))})[column_no] AS column_name"
    )
    return profiles.selectExpr(
        f"{quoted(table_name)} AS table_name", column_name_expr, "* EXCEPT (column_no)"
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Count rows per column and value as (column_no, is_null, holders), in one scan with partial aggregation."""
    stack_args = []
    for column_no, (column, dtype) in enumerate(df.dtypes):
        target_slot = _NUMBER_SLOTS.get(dtype, "text")
        slot_exprs = [
            f"{slot_type}({column if slot == target_slot else 'NULL'})"
            for slot, slot_type in _SLOT_TYPES.items()
        ]
        stack_args.append(f"{column_no}, {', '.join(slot_exprs)}")
    unpivoted = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, {', '.join(_SLOT_TYPES)})"
    )
    value_counts = unpivoted.groupBy("column_no", *_SLOT_TYPES).agg(
        F.count("*").alias("holders")
    )
    return value_counts.selectExpr(
        "column_no",
        "text IS NULL AND whole IS NULL AND real IS NULL AS is_null",
        "holders",
    )


def detect_schema_drift(records: DataFrame, source: JsonSource) -> DataFrame:
    """Return one row per observed top-level key and JSON type, and per declared key missing from any record.

    The load silently ignores undeclared keys and sets missing ones to null. This reports both, with the
    affected line and file counts and the first file path. Records are parsed once and counted per file.
    """
    declared_keys_expr = f"array({', '.join(map(quoted, source.keys.values()))})"
    grouped_keys = explode_json_keys(records).groupBy("path", "key", "json_type")
    # Count every declared key as missing once per object, then subtract one for each key that is present.
    count_deltas_expr = f"""
        CASE
            WHEN key IS NULL THEN transform({declared_keys_expr}, name -> (name AS json_key, 'missing' AS json_type, lines))
            ELSE array(
                (key AS json_key, json_type, lines),
                (key AS json_key, 'missing' AS json_type, -lines AS lines))
        END"""
    count_deltas = grouped_keys.agg(F.count("*").alias("lines")).selectExpr(
        "path", f"inline({count_deltas_expr})"
    )
    counts_per_file = (
        count_deltas.groupBy("json_key", "json_type", "path")
        .agg(F.sum("lines").alias("lines"))
        .filter("lines > 0")
    )
    return counts_per_file.groupBy("json_key", "json_type").agg(
        F.expr(f"array_contains({declared_keys_expr}, json_key) AS declared"),
        F.sum("lines").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("path").alias("first_path"),
    )
