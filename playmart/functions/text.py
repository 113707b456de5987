"""String expressions for blank handling, concatenated keys and text normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return, as a SQL literal.
_ASCII_WHITESPACE = r"' \t\n\u000B\u000C\r'"


def quoted(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(text: str) -> str:
    """Return SQL that checks whether a string is empty or contains only ASCII whitespace.

    Nearly all values start with a visible character, so the first comparison short-circuits the trim.
    """
    return f"({text} < '!' AND btrim({text}, {_ASCII_WHITESPACE}) = '')"


def blank_as_null(text: str) -> str:
    """Return SQL that replaces blank strings with null and leaves other values untrimmed."""
    return f"if({is_blank(text)}, NULL, {text})"


def format_plain_decimal(number: str) -> Column:
    """Format a double with no exponent and at least one decimal place: ``1.0E7`` becomes ``10000000.0``."""
    text = f"string(abs({number}))"
    digits = f"rtrim('0', replace(substring_index({text}, 'E', 1), '.'))"
    num_int_digits = f"(int(substring_index({text}, 'E', -1)) + 1)"
    return F.expr(f"""
        if({number} < 0, '-', '') || CASE
            WHEN NOT contains({text}, 'E') THEN {text}
            WHEN {num_int_digits} <= 0 THEN '0.' || repeat('0', -{num_int_digits}) || {digits}
            WHEN {num_int_digits} >= length({digits}) THEN rpad({digits}, {num_int_digits}, '0') || '.0'
            ELSE overlay({digits} PLACING '.' FROM {num_int_digits} + 1 FOR 0)
        END""")


def concat_key(title: str, artist: str, duration: str) -> Column:
    """Concatenate title, artist and duration without a delimiter. Return null if any input is null."""
    return F.concat(title, artist, format_plain_decimal(duration))


def normalize_text(text: str) -> Column:
    """Normalize text to lowercase Unicode NFC, collapse ASCII whitespace to single spaces, and trim."""

    # Spark has no built-in for Unicode normalization. A local function is pickled by value,
    # so executors don't need the package installed.
    @F.pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(text)), r"\s+", " "))
