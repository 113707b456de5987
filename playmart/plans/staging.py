"""Load raw JSON records into typed, cleaned staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import is_blank
from playmart.model import REJECTED_RECORDS, TableSpec
from playmart.operators.constraints import (
    breaks_any,
    drop_null_keys,
    not_null,
    require_no_violations,
)
from playmart.operators.joins import lookup, union_all
from playmart.operators.merge import filter_new_rows
from playmart.runtime import materialize, map_concurrently
from playmart.sources.json_records import JsonSource, parse_records
from playmart.sources.tables import Draft, Table, draft_split
from playmart.sources.warehouse import Warehouse

# A source and its (path, line_no, record) rows.
Delivery = tuple[JsonSource, DataFrame]


def draft_staging(
    source: JsonSource,
    records: DataFrame,
    staging: Table,
    quarantine: Table,
    replaces: bool,
) -> tuple[Draft, Draft]:
    """Parse the records once, writing valid ones to a staging draft and malformed ones to a quarantine draft.

    Rows that parse but lack a required value, such as guest events, are dropped.
    """
    is_malformed = "reason IS NOT NULL"
    is_incomplete = breaks_any(not_null(*source.required))
    parsed = parse_records(records, source).filter(
        f"{is_malformed} OR NOT {is_incomplete}"
    )
    return draft_split(parsed, is_malformed, staging, quarantine, replaces)


def stage(
    warehouse: Warehouse, deliveries: Sequence[Delivery], strict: bool = False
) -> list[DataFrame]:
    """Overwrite each source's staging table with its delivery, and return the staged DataFrames in input order.

    Malformed records are appended to ``rejected_records`` unless already present. With ``strict``,
    any malformed record fails the load instead, and nothing is staged from any source.
    """
    quarantine = warehouse.table(REJECTED_RECORDS)

    def draft_delivery(delivery: Delivery) -> tuple[Draft, Draft]:
        source, records = delivery
        return draft_staging(
            source, records, warehouse.table(source.table), quarantine, replaces=True
        )

    drafts = map_concurrently(warehouse.spark, draft_delivery, deliveries)
    rejected = Draft(
        quarantine,
        [
            folder
            for _, quarantine_draft in drafts
            for folder in quarantine_draft.folders
        ],
    )
    if rejected.folders:
        if strict:
            require_no_violations(rejected.read(), "a record cannot be read")
        if quarantine.has_files:
            rejected = quarantine.draft(
                filter_new_rows(rejected.read(), quarantine.read())
            )
        rejected.commit()
    return [staging_draft.commit() for staging_draft, _ in drafts]


def quarantine_records(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Append new malformed records to ``rejected_records`` and return them, without staging the valid records."""
    quarantine = warehouse.table(REJECTED_RECORDS)
    rejected = union_all(
        parse_records(records, source)
        .filter("reason IS NOT NULL")
        .select(*REJECTED_RECORDS.columns)
        for source, records in deliveries
    )
    return quarantine.append(filter_new_rows(rejected, quarantine.read()))


def get_file_staging_spec(source: JsonSource) -> TableSpec:
    """Return the staging table spec for :func:`stage_files_atomically`, which adds each row's source file path."""
    return TableSpec(
        f"{source.table.name}_by_file", {**source.table.types, "path": "string"}
    )


def stage_files_atomically(
    warehouse: Warehouse, source: JsonSource, records: DataFrame
) -> DataFrame:
    """Stage each file atomically: a malformed record rejects its whole file without affecting other files.

    Returns one row per file with its count of non-blank ``records``, ``first_bad_line``, whether it was
    ``loaded``, and ``rows_staged`` as counted in the written table.
    """
    parsed = materialize(parse_records(records, source))
    failed_files = parsed.filter("reason IS NOT NULL").groupBy("path")
    failed_files = materialize(
        failed_files.agg(
            F.min("line_no").alias("first_bad_line"), F.count("*").alias("bad_lines")
        )
    )
    valid_rows = lookup(
        drop_null_keys(parsed, source.required), failed_files, ["path"], "left_anti"
    )
    staged = warehouse.table(get_file_staging_spec(source)).replace(valid_rows)

    record_counts = records.groupBy("path").agg(
        F.expr(f"count_if(NOT {is_blank('record')}) AS records")
    )
    staged_counts = staged.groupBy("path").agg(F.count("*").alias("rows_staged"))
    report = record_counts.join(failed_files, "path", "left").join(
        staged_counts, "path", "left"
    )
    return report.selectExpr(
        "path",
        "records",
        "first_bad_line",
        "bad_lines IS NULL AS loaded",
        "coalesce(rows_staged, 0) AS rows_staged",
    )
