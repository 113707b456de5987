"""Pre-load checks for required values and string length limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.events import REQUIRED_PLAY_COLUMNS
from playmart.matching.catalogue import candidates
from playmart.model import DEFAULT_TEXT_BYTES, SONG_KEYS, TEXT_BYTES, TableSpec
from playmart.operators.constraints import (
    Rule,
    violations_expr,
    max_bytes,
    not_null,
    require_no_violations,
    find_violations,
)
from playmart.operators.joins import union_all
from playmart.plans.songplays import FACT_COLUMN_MAPPING, with_fact_columns
from playmart.runtime import map_concurrently
from playmart.sources.tables import Draft, draft_split
from playmart.sources.warehouse import Warehouse

REQUIRED_FACT_COLUMNS = [
    FACT_COLUMN_MAPPING.get(column, column) for column in REQUIRED_PLAY_COLUMNS
]
# A song can be looked up only if all of these are non-null.
REQUIRED_CATALOGUE_COLUMNS = ("title", "name", "duration")


def check_required_values(
    warehouse: Warehouse,
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Return one row per null in a column the fact load requires, across staged plays and catalogue entries.

    Every input row is written to ``<target>_passing`` or ``<target>_violating``, for the targets ``songplays``
    and ``catalogue``. With ``strict``, a violation raises instead, and no table is modified.
    """
    checks = [
        ("songplays", with_fact_columns(plays), not_null(*REQUIRED_FACT_COLUMNS)),
        (
            "catalogue",
            candidates(songs, artists),
            not_null(*REQUIRED_CATALOGUE_COLUMNS),
        ),
    ]
    drafts = map_concurrently(
        warehouse.spark,
        lambda check: _draft_valid_and_invalid(warehouse, *check, strict),
        checks,
    )
    (_, invalid_plays), (_, invalid_entries) = [
        [draft.commit() for draft in pair] for pair in drafts
    ]

    column_name_sql = "explode(transform(violations, label -> substring_index(label, ':', 1))) AS column_name"
    play_violations = invalid_plays.selectExpr(
        "'songplays' AS target", column_name_sql, "user_id", "session_id", "start_time"
    )
    catalogue_violations = invalid_entries.selectExpr(
        "'catalogue' AS target", column_name_sql, *SONG_KEYS
    )
    return play_violations.unionByName(catalogue_violations, allowMissingColumns=True)


def check_widths(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Return one row per string column with its byte limit, violation count and maximum byte length.

    ``multibyte_only`` counts the violations that a character limit would miss. Violating rows are written
    untruncated to ``<table>_too_long``. With ``strict``, a violation raises instead, and no table is modified.
    """

    def draft_violations(table_name: str) -> Draft:
        violations = find_violations(
            tables[table_name], max_bytes(_get_byte_limits(tables[table_name]))
        )
        draft = warehouse.table(
            _infer_spec(f"{table_name}_too_long", violations)
        ).draft(violations, replaces=True)
        if strict:
            require_no_violations(draft.read(), f"a value in {table_name} is too long")
        return draft

    for draft in map_concurrently(warehouse.spark, draft_violations, tables):
        draft.commit()
    return union_all(
        _build_width_report(table_name, df) for table_name, df in tables.items()
    )


def _draft_valid_and_invalid(
    warehouse: Warehouse,
    target: str,
    df: DataFrame,
    rules: Sequence[Rule],
    strict: bool,
) -> tuple[Draft, Draft]:
    checked = df.selectExpr("*", f"{violations_expr(rules)} AS violations")
    valid_table = warehouse.table(_infer_spec(f"{target}_passing", df))
    invalid_table = warehouse.table(_infer_spec(f"{target}_violating", checked))
    valid_draft, invalid_draft = draft_split(
        checked, "violations IS NOT NULL", valid_table, invalid_table, replaces=True
    )
    if strict:
        require_no_violations(
            invalid_draft.read(), f"a row for {target} lacks a required value"
        )
    return valid_draft, invalid_draft


def _infer_spec(table_name: str, df: DataFrame) -> TableSpec:
    return TableSpec(table_name, dict(df.dtypes))


def _get_byte_limits(df: DataFrame) -> dict[str, int]:
    return {
        column: TEXT_BYTES.get(column, DEFAULT_TEXT_BYTES)
        for column, dtype in df.dtypes
        if dtype == "string"
    }


def _build_width_report(table_name: str, df: DataFrame) -> DataFrame:
    """Compute length metrics for all string columns in one aggregation, then unpivot to one row per column."""
    metrics_sql = ", ".join(
        f"""struct(
            '{column}' AS column_name,
            {limit} AS limit_bytes,
            count_if(octet_length({column}) > {limit}) AS violations,
            count_if(octet_length({column}) > {limit} AND length({column}) <= {limit}) AS multibyte_only,
            max(octet_length({column})) AS max_bytes)"""
        for column, limit in _get_byte_limits(df).items()
    )
    return df.agg(F.expr(f"array({metrics_sql}) AS measures")).selectExpr(
        f"'{table_name}' AS table_name", "inline(measures)"
    )
