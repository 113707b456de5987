from datetime import date, datetime
from decimal import Decimal

from playmart.functions import instants
from playmart.functions.text import concat_key, normalize_text, format_plain_decimal
from tests.support import at, table


def evaluate_columns(spark, dtype, inputs, *columns):
    rows = (
        table(spark, f"position int, x {dtype}", enumerate(inputs))
        .orderBy("position")
        .select(*columns)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_epoch_ms_converts_to_utc_timestamp_and_date(spark):
    # The second-to-last value falls in the session time zone's daylight saving gap.
    timestamps_ms = [0, -1, -instants.DAY_MS, 1_583_634_600_123, 1_609_459_199_999]
    converted = evaluate_columns(
        spark,
        "bigint",
        timestamps_ms,
        instants.epoch_ms_to_timestamp("x"),
        instants.epoch_ms_to_date("x"),
    )
    assert converted == [
        (at(epoch_ms), at(epoch_ms).date()) for epoch_ms in timestamps_ms
    ]


def test_out_of_range_epoch_ms_converts_to_null(spark):
    converted = evaluate_columns(
        spark,
        "bigint",
        [2**63 - 1, -(2**63), None],
        instants.epoch_ms_to_timestamp("x"),
        instants.epoch_ms_to_date("x"),
    )
    assert converted == [(None, None)] * 3


def test_calendar_fields_use_iso_weeks_calendar_years_and_sunday_as_zero(spark):
    timestamps = [
        datetime(2021, 1, 2, 23, 59),
        datetime(2021, 1, 3),
        datetime(2018, 12, 31),
        datetime(2020, 3, 8, 2, 30),
    ]
    assert evaluate_columns(
        spark,
        "timestamp_ntz",
        timestamps,
        *instants.extract_calendar_fields("x").values(),
    ) == [
        (23, 2, 53, 1, 2021, 6),
        (0, 3, 53, 1, 2021, 0),
        (0, 31, 1, 12, 2018, 1),
        (2, 8, 10, 3, 2020, 0),
    ]


def test_week_month_and_epoch_conversions_handle_pre_epoch_timestamp(spark):
    columns = (
        instants.week_start("x"),
        instants.format_year_month("x"),
        instants.hours_since_epoch("x"),
        instants.timestamp_to_epoch_micros("x"),
    )
    assert evaluate_columns(
        spark, "timestamp_ntz", [datetime(1969, 12, 31, 23, 59, 59, 999_999)], *columns
    ) == [(date(1969, 12, 29), "1969-12", -1, -1)]


def test_format_plain_decimal_avoids_scientific_notation(spark):
    numbers = [
        200.5,
        3.0,
        0.0,
        -2.25,
        1e7,
        12345678.9,
        123456789.0,
        1.5e12,
        0.001,
        0.00025,
        -1e-9,
    ]
    expected = [format(Decimal(repr(number)), "f") for number in numbers]
    assert evaluate_columns(
        spark, "double", [*numbers, -0.0, None], format_plain_decimal("x")
    ) == [*expected, "0.0", None]


def test_concat_key_has_no_delimiter_and_propagates_nulls(spark):
    df = table(
        spark,
        "a string, b string, c double",
        [("ab", "c", 1.0), ("a", "bc", 1.0), ("a", None, 1.0)],
    )
    assert [row[0] for row in df.select(concat_key("a", "b", "c")).collect()] == [
        "abc1.0",
        "abc1.0",
        None,
    ]


def test_normalizes_case_whitespace_and_unicode_but_preserves_accents(spark):
    texts = [
        "\t CAFE\N{COMBINING ACUTE ACCENT}  au\nLait ",
        "cafe",
        "a\N{NO-BREAK SPACE}b",
        " ",
        None,
    ]
    expected = ["café au lait", "cafe", "a\N{NO-BREAK SPACE}b", "", None]
    assert evaluate_columns(spark, "string", texts, normalize_text("x")) == expected
