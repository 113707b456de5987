"""Filters and violation reports for column constraints that Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import null_safe_join
from playmart.runtime import materialize


class ConstraintError(ValueError):
    """Raised in strict mode, before anything is committed, when a row cannot be loaded."""


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. ``broken`` is a SQL predicate that is true on violation and never null."""

    column: str
    kind: str
    broken: str

    @property
    def label(self) -> str:
        return f"{self.column}:{self.kind}"


def not_null(*columns: str) -> list[Rule]:
    """Build a NOT NULL rule for each column; empty strings pass."""
    return [Rule(column, "null", f"{column} IS NULL") for column in columns]


def max_bytes(limits: Mapping[str, int]) -> list[Rule]:
    """Build rules that limit each column's length in UTF-8 bytes; nulls pass."""
    return [
        Rule(
            column,
            "too_long",
            f"{column} IS NOT NULL AND octet_length({column}) > {limit}",
        )
        for column, limit in limits.items()
    ]


def in_range(column: str, lower: int, upper: int) -> list[Rule]:
    """Build a rule that restricts a column to an inclusive range; nulls pass."""
    return [
        Rule(
            column,
            "out_of_range",
            f"{column} IS NOT NULL AND ({column} < {lower} OR {column} > {upper})",
        )
    ]


def breaks_any(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true when a row violates any rule."""
    return "(" + " OR ".join(f"({rule.broken})" for rule in rules) + ")"


def violations_expr(rules: Sequence[Rule]) -> str:
    """Return SQL for an array of the ``column:kind`` labels of a row's violations, or null if it has none."""
    labels = ", ".join(f"if({rule.broken}, '{rule.label}', NULL)" for rule in rules)
    return f"if({breaks_any(rules)}, split(concat_ws(',', {labels}), ','), NULL)"


def passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that satisfy all rules."""
    return df.filter(f"NOT {breaks_any(rules)}")


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, with the violated rules listed in an added ``violations`` column."""
    return df.filter(breaks_any(rules)).selectExpr(
        "*", f"{violations_expr(rules)} AS violations"
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, the filter is pushed down to the Parquet reader."""
    return passing(df, not_null(*keys))


def require_no_violations(invalid_df: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintError` with an example row if ``invalid_df`` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise ConstraintError(f"{message}, for example {example.asDict()}")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row. Only the key columns are read and shuffled.

    The result is materialized so that joins against it avoid a shuffle when duplicates are rare, as expected.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    return materialize(counts.filter("_copies > 1").select(*keys))


def count_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the total rows (``copies``) and distinct rows (``versions``) for each duplicate key."""
    duplicates = null_safe_join(df, find_duplicate_keys(df, keys), keys, "left_semi")
    versions = duplicates.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return versions.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    )
