"""Insert-if-absent and upsert, expressed as joins since Parquet has no MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.operators.joins import null_safe_join, lookup


def filter_new_keys(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key isn't already stored. Either side may contain duplicate keys."""
    return lookup(incoming, stored.select(*keys).distinct(), keys, "left_anti")


def filter_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows with no null-safe match on all columns of ``stored``, preserving duplicates."""
    return null_safe_join(incoming, stored.distinct(), stored.columns, "left_anti")


def classify_changes(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    match_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key on either side, with ``incoming`` and ``stored`` structs and an ``outcome``.

    Both sides must have one row per key. The outcome is ``keep`` if there is no incoming row, ``insert`` if
    there is no stored row, and ``same`` if no column in ``update_cols`` differs. A difference is an ``update``
    only if all ``match_cols`` are equal, confirming that both rows describe the same entity; here a null
    counts as neither a match nor a change. Other differences are ``blocked``.
    """
    values = f"struct({', '.join([*match_cols, *update_cols])})"
    unchanged = " AND ".join(
        f"incoming.{column} <=> stored.{column}" for column in update_cols
    )
    changed = " OR ".join(
        f"incoming.{column} <> stored.{column}" for column in update_cols
    )
    can_update = " AND ".join(
        [
            f"({changed})",
            *(f"incoming.{column} = stored.{column}" for column in match_cols),
        ]
    )
    joined = incoming.selectExpr(*keys, f"{values} AS incoming").join(
        stored.selectExpr(*keys, f"{values} AS stored"), list(keys), "full"
    )
    outcome = f"""
        CASE
            WHEN incoming IS NULL THEN 'keep'
            WHEN stored IS NULL THEN 'insert'
            WHEN {unchanged} THEN 'same'
            WHEN {can_update} THEN 'update'
            ELSE 'blocked'
        END"""
    return joined.selectExpr("*", f"{outcome} AS outcome")


def upsert(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    match_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return the stored table with the inserts and updates from :func:`classify_changes` applied."""
    changes = classify_changes(incoming, stored, keys, match_cols, update_cols)
    merged = changes.selectExpr(
        *keys, "if(outcome IN ('insert', 'update'), incoming, stored) AS merged"
    )
    return merged.select(*keys, "merged.*")
