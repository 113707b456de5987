"""Read JSON records from folders and parse them into typed columns."""

from __future__ import annotations

import dataclasses
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.json import (
    is_object,
    keys_are_valid,
    parse_document,
    parse_keys,
    extract_text_at_path,
    typed,
    extract_key_types,
)
from playmart.functions.text import blank_as_null, is_blank, quoted
from playmart.model import EVENT_KEYS, SONG_KEYS, STAGING_LOGS, STAGING_SONGS, TableSpec
from playmart.sources.folders import Folder
from playmart.sources.hidden import list_hidden_uris, read_hidden_files

# Maximum bytes per trigger. A larger backlog is split across several micro-batches.
BATCH_BYTES = 64 * 2**30

RECORD_COLUMNS = (
    "_metadata.file_path AS path",
    "CAST(NULL AS bigint) AS line_no",
    "value AS record",
)
# A single-segment path, $.key or $['key'], is equivalent to a top-level key.
_TOP_LEVEL_PATH_PATTERN = re.compile(r"\A[$](?:[.](\w+)|\['([^'$][^']*)'\])\Z")
# By default, a file stream ignores late-arriving files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class JsonSource:
    """Mapping from a source's JSON records to the columns of a staging table.

    Each column reads the top-level key of the same name, unless ``bindings`` maps it to another key or a
    path such as ``$.client['net type']``. Keys are case-sensitive. Rows missing a value in any
    ``required`` column cannot be loaded.
    """

    name: str
    table: TableSpec
    required: tuple[str, ...]
    bindings: Mapping[str, str] = field(default_factory=dict)

    @property
    def keys(self) -> dict[str, str]:
        """The JSON key or path for each column."""
        return {
            column: self.bindings.get(column, column) for column in self.table.columns
        }


LOG_SOURCE = JsonSource(
    "logs",
    STAGING_LOGS,
    EVENT_KEYS,
    {
        "firstname": "firstName",
        "iteminsession": "itemInSession",
        "lastname": "lastName",
        "sessionid": "sessionId",
        "useragent": "userAgent",
        "userid": "userId",
    },
)
SONG_SOURCE = JsonSource("songs", STAGING_SONGS, SONG_KEYS)


def log_source_from_jsonpaths(spark: SparkSession, paths_file: str) -> JsonSource:
    """Build the log source from a ``{"jsonpaths": [...]}`` file with one path per staging column, in column order."""
    paths = json.loads(spark.read.text(paths_file, wholetext=True).first().value)[
        "jsonpaths"
    ]
    return dataclasses.replace(
        LOG_SOURCE, bindings=dict(zip(STAGING_LOGS.columns, paths, strict=True))
    )


def read_records(
    spark: SparkSession, folder: str, whole_files: bool = False
) -> DataFrame:
    """Recursively read the files under ``folder`` as one (path, line_no, record) row per line.

    Set ``whole_files`` to read each file as a single record, for multiline documents.
    """
    lines_df = spark.read.text(
        folder, wholetext=whole_files, lineSep="\n", recursiveFileLookup=True
    )
    records_df = lines_df.selectExpr(*RECORD_COLUMNS)
    hidden_uris = list_hidden_uris(Folder(spark, folder))
    return (
        records_df.union(read_hidden_files(spark, hidden_uris, whole_files))
        if hidden_uris
        else records_df
    )


def stream_records(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Like :func:`read_records`, but stream files as they land under ``folder``. Hidden files are skipped."""
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        *RECORD_COLUMNS
    )


def parse_records(records_df: DataFrame, source: JsonSource) -> DataFrame:
    """Parse each non-blank record into a row with both the staging and quarantine columns.

    ``reason`` is null for valid records. Otherwise it is ``not_object``, or ``bad_number`` with the
    alphabetically first invalid key in ``bad_key``, and ``raw_text`` holds the original record.
    """
    dtypes = source.table.types
    text_df = _with_text_fields(
        records_df.filter(f"NOT {is_blank('record')}"), source.keys
    )
    typed_df = text_df.selectExpr(
        "*",
        *(
            f"{typed(f'texts.{column}', dtype)} AS {column}"
            for column, dtype in dtypes.items()
        ),
    )
    output_cols = _with_pushdown_barrier(
        f"'{source.name}' AS source",
        "CASE WHEN NOT is_object THEN 'not_object' WHEN bad_key IS NOT NULL THEN 'bad_number' END AS reason",
        "if(is_object, bad_key, NULL) AS bad_key",
        "if(is_object AND bad_key IS NULL, NULL, record) AS raw_text",
        *dtypes,
    )
    return typed_df.withColumn("bad_key", _first_invalid_numeric_key(source)).select(
        "path", "line_no", output_cols
    )


def extract_paths(records_df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return path, line_no and a string column for each of ``paths``, dropping records that aren't JSON objects.

    A value is null if a path segment is missing or has the wrong type, or the path resolves to null or a blank string.
    """
    output_cols = _with_pushdown_barrier(
        "is_object",
        *(f"{blank_as_null(f'texts.{column}')} AS {column}" for column in paths),
    )
    return (
        _with_text_fields(records_df, paths)
        .select("path", "line_no", output_cols)
        .filter("is_object")
        .drop("is_object")
    )


def explode_json_keys(records_df: DataFrame) -> DataFrame:
    """Return (path, key, json_type) for each top-level key of each record that is a JSON object.

    Each object also emits one row with a null key, so that objects can be counted along with their keys.
    """
    documents_df = records_df.select(
        "path",
        "record",
        _with_pushdown_barrier(f"{parse_document('record')} AS document"),
    )
    entries_expr = f"concat({extract_key_types('record', 'document')}, array(NULL))"
    return documents_df.selectExpr(
        "path", f"inline(if({is_object('record', 'document')}, {entries_expr}, NULL))"
    )


def _with_text_fields(records_df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Add ``is_object`` and ``texts``, a struct of the string values at each column's key or path.

    If all keys are top-level, they are extracted during parsing, which is faster than path lookups on a variant.
    """
    keys = {
        column: _TOP_LEVEL_PATH_PATTERN.sub(r"\1\2", key)
        for column, key in keys.items()
    }
    if any(key.startswith("$") for key in keys.values()):
        parse_expr = parse_document("record")
        is_valid_expr = is_object("record", "parsed")
        paths = [key if key.startswith("$") else f"$['{key}']" for key in keys.values()]
        text_exprs = [extract_text_at_path("record", "parsed", path) for path in paths]
    else:
        parse_expr = parse_keys("record", sorted(set(keys.values())))
        is_valid_expr = keys_are_valid("parsed")
        text_exprs = [f"parsed[{quoted(key)}]" for key in keys.values()]
    fields = ", ".join(
        f"{expr} AS {column}" for column, expr in zip(keys, text_exprs, strict=True)
    )
    return records_df.withColumn("parsed", F.expr(parse_expr)).selectExpr(
        *records_df.columns,
        f"{is_valid_expr} AS is_object",
        f"struct({fields}) AS texts",
    )


def _first_invalid_numeric_key(source: JsonSource) -> Column:
    """Return the alphabetically first numeric key whose non-blank value failed to parse."""
    numeric_fields = sorted(
        (key, column)
        for column, key in source.keys.items()
        if source.table.types[column] != "string"
    )
    invalid_key_exprs = [
        f"if({column} IS NULL AND NOT {is_blank(f'texts.{column}')}, {quoted(key)}, NULL)"
        for key, column in numeric_fields
    ]
    return F.expr(f"coalesce({', '.join([*invalid_key_exprs, 'string(NULL)'])})")


def _with_pushdown_barrier(*exprs: str) -> Column:
    """Project SQL expressions as columns, blocking predicate pushdown so that filters don't re-parse the record."""
    return F.expr(f"inline(array(struct({', '.join(exprs)})))")
