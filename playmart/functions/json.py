"""Strict JSON parsing and type casting.

Spark's parsers stop after the first complete value, so they accept ``{"a": 1} junk``. To detect trailing content,
a sentinel key is inserted before the record's last brace. The sentinel is a top-level key only if that brace closes
the record's first object, so a single parse both extracts the values and validates the record.

The ``from_json`` parse has no size or depth limit and is the source of truth for validity. Variants are faster for
reading all keys or nested keys but do have such limits, so records that fail variant parsing use a fallback.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from playmart.functions.text import blank_as_null, quoted

# Generated randomly per process so that it cannot collide with a key in the input.
SENTINEL_KEY = f"end_{uuid.uuid4().hex[:16]}"
_ERROR_FIELD = "_parse_error"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# The parser's key length limit is not configurable. Keys are truncated to this length, far above any key we look up.
_MAX_KEY_CHARS = 20_000
_STRING_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""
_PATH_SEGMENT_PATTERN = re.compile(
    r"""\.([^.[]+)|\['([^']*)'\]|\["([^"]*)"\]|\[([0-9]+)\]"""
)
_TRAILING_WHITESPACE_PATTERN = r"r'\}[ \t\r\n]+\z'"

# Patterns for integer and general number literals, following the JSON grammar.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + "(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
}


def parse_keys(record: str, keys: Sequence[str]) -> str:
    """Return SQL that parses top-level keys into a struct of strings. Only meaningful if :func:`keys_are_valid`."""
    with_sentinel = _shorten_long_keys(record, _append_sentinel_key)
    fields = ", ".join(
        f"{_quote_identifier(key)} string"
        for key in (*keys, SENTINEL_KEY, _ERROR_FIELD)
    )
    return _from_json(with_sentinel, f"struct<{fields}>")


def keys_are_valid(parsed: str) -> str:
    """Return SQL that checks whether a :func:`parse_keys` result came from exactly one JSON object."""
    return f"({parsed}.{SENTINEL_KEY} IS NOT NULL AND {parsed}.{_ERROR_FIELD} IS NULL)"


def parse_document(record: str) -> str:
    """Return SQL that parses the full record plus :data:`SENTINEL_KEY` as a variant. See :func:`document_is_valid`."""
    return f"try_parse_json({_append_sentinel_key(record)})"


def document_is_valid(variant: str) -> str:
    """Return SQL that checks whether a :func:`parse_document` result came from exactly one JSON object."""
    return f"(try_variant_get({variant}, '$.{SENTINEL_KEY}', 'int') IS NOT NULL)"


def is_object(record: str, variant: str) -> str:
    """Return SQL that checks whether a record is exactly one JSON object, even if variant parsing failed."""
    return f"({document_is_valid(variant)} OR {keys_are_valid(parse_keys(record, []))})"


def extract_text_at_path(record: str, variant: str, path: str) -> str:
    """Return SQL that extracts the value at a JSON path as a string, given a valid record and its variant.

    Variants round long numbers and lose the original decimal formatting, so those values are read from the raw record.
    """
    schema = "string"
    segments = _PATH_SEGMENT_PATTERN.findall(path)
    for *key, index in reversed(segments):
        schema = (
            f"array<{schema}>"
            if index
            else f"struct<{_quote_identifier(''.join(key))} {schema}>"
        )
    from_text = _from_json(_shorten_long_keys(record), schema)
    for *key, index in segments:
        from_text = (
            f"get({from_text}, {index})"
            if index
            else f"{from_text}.{_quote_identifier(''.join(key))}"
        )
    from_variant = f"try_variant_get({variant}, {quoted(path)}, 'string')"
    is_inexact = f"schema_of_variant(try_variant_get({variant}, {quoted(path)})) LIKE ANY ('DOUBLE', 'DECIMAL%')"
    return f"coalesce(if({variant} IS NULL OR {is_inexact}, {from_text}, NULL), {from_variant})"


def extract_key_types(record: str, variant: str) -> str:
    """Return SQL for the array of top-level (key, json_type) pairs, given a valid record and its variant."""
    from_variant = f"""transform(
        filter(map_entries(variant_get({variant}, '$', 'map<string, variant>')), entry -> entry.key <> '{SENTINEL_KEY}'),
        entry -> struct(
            entry.key AS key,
            decode(substring_index(schema_of_variant(entry.value), '<', 1), 'STRING', 'string', 'VOID', 'null',
                'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object', 'number') AS json_type))"""
    # If the variant is null, tokenize the record and track nesting depth. Keys and values alternate at depth 1.
    tokens = rf"""regexp_extract_all({record}, r'"{_STRING_CHAR_PATTERN}*+"|[-+.\w]++|[\[\]{{}}]', 0)"""
    entry = f"""struct(
        {_from_json("concat('[', seen.key, ']')", "array<string>")}[0] AS key,
        decode(left(token, 1), '"', 'string', 'n', 'null', 't', 'boolean', 'f', 'boolean',
            '[', 'array', '{{', 'object', 'number') AS json_type)"""
    from_text = f"""aggregate(
        {tokens},
        CAST(struct(0, NULL, array()) AS
            struct<depth int, key string, entries array<struct<key string, json_type string>>>),
        (seen, token) -> struct(
            seen.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')) AS depth,
            if(seen.depth = 1 AND seen.key IS NULL, token, NULL) AS key,
            if(seen.key IS NULL, seen.entries, concat(seen.entries, array({entry}))) AS entries),
        seen -> seen.entries)"""
    return f"if({variant} IS NULL, {from_text}, {from_variant})"


def typed(text: str, data_type: str) -> str:
    """Return SQL that casts a JSON value's text to string, int, bigint or double, or null if blank or invalid.

    A plain cast is too lenient for numbers: it would accept ``+5``, ``1d`` and ``NaN``.
    """
    if data_type == "string":
        return blank_as_null(text)
    number = f"try_cast({text} AS {data_type})"
    is_valid = rf"{text} RLIKE r'\A{_PATTERNS_BY_TYPE[data_type]}\z'"
    if data_type == "double":
        is_valid += f" AND abs({number}) < double('inf')"
    return f"if({is_valid}, {number}, NULL)"


def _from_json(text: str, schema: str) -> str:
    options = ", ".join(
        quoted(part) for option in _PARSER_OPTIONS.items() for part in option
    )
    return f"from_json({text}, {quoted(schema)}, map({options}))"


def _quote_identifier(key: str) -> str:
    return "`" + key.replace("`", "``") + "`"


def _shorten_long_keys(record: str, transform: Callable[[str], str] = str) -> str:
    """Return SQL that truncates oversized keys in the record and then applies ``transform``."""
    truncated = rf"""regexp_replace({record},
        r'("{_STRING_CHAR_PATTERN}{{0,{_MAX_KEY_CHARS}}}+)(?:{_STRING_CHAR_PATTERN}++(?="\s*+:))?({_STRING_CHAR_PATTERN}*+")', '$1$2')"""
    return f"if(octet_length({record}) > {_MAX_KEY_CHARS}, {transform(truncated)}, {transform(record)})"


def _append_sentinel_key(record: str) -> str:
    """Return SQL that appends the sentinel key to the record, or null if it doesn't end in a closing brace.

    The common case, with no trailing whitespace, takes a fast path that strips the last byte.
    """
    unclosed = f"""
        CASE
            WHEN endswith({record}, '}}') THEN string(substring(binary({record}), 1, octet_length({record}) - 1))
            WHEN {record} RLIKE {_TRAILING_WHITESPACE_PATTERN} THEN regexp_replace({record}, {_TRAILING_WHITESPACE_PATTERN}, '')
        END"""
    # An object with no double quotes has no keys, so the sentinel needs no leading comma.
    comma = f"""if(contains({record}, '"'), ',', '')"""
    return f"""concat({unclosed}, {comma}, '"{SENTINEL_KEY}":0}}')"""
