"""Conversions between epoch values, UTC timestamps (``TIMESTAMP_NTZ``) and calendar fields.

Each function takes a column name or SQL expression and is independent of the session time zone.
``date_format``, ``date_trunc`` and ``timestampdiff`` are avoided because they shift timestamps that
fall in that zone's daylight saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# Timestamps are stored as 64-bit microseconds, which limits them to this many milliseconds before or after the epoch.
MAX_EPOCH_MS = (2**63 - 1) // 1000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.expr(
        f"CASE WHEN {epoch_ms} >= {-MAX_EPOCH_MS} AND {epoch_ms} <= {MAX_EPOCH_MS} "
        f"THEN timestampadd(MILLISECOND, {epoch_ms}, {_EPOCH}) END"
    )


def timestamp_to_epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.expr(f"({timestamp} - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def period_no(epoch_ms: str, period_ms: int) -> Column:
    """Return the index of the period containing ``epoch_ms``, counted from the epoch and negative before it."""
    return F.expr(f"({epoch_ms}) div {period_ms} - int(({epoch_ms}) % {period_ms} < 0)")


def epoch_ms_to_date(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a date, or null if out of range."""
    return F.date_from_unix_date(period_no(epoch_ms, DAY_MS).try_cast("int"))


def hours_since_epoch(timestamp: str) -> Column:
    """Return the number of hours from the epoch to a timestamp, rounded down."""
    return F.expr(f"unix_date(date({timestamp})) * 24L + hour({timestamp})")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.expr(f"trunc(date({timestamp}), 'week')")


def format_year_month(timestamp: str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.expr(f"substring_index(string(date({timestamp})), '-', 2)")


def extract_calendar_fields(timestamp: str) -> dict[str, Column]:
    """Extract the time dimension fields, using the ISO week, the calendar year and weekday 0 for Sunday."""
    return {
        "hour": F.expr(f"hour({timestamp})"),
        "day": F.expr(f"dayofmonth({timestamp})"),
        "week": F.expr(f"weekofyear({timestamp})"),
        "month": F.expr(f"month({timestamp})"),
        "year": F.expr(f"year({timestamp})"),
        "weekday": F.expr(f"dayofweek({timestamp}) - 1"),
    }
