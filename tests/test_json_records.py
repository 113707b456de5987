"""Tests for parsing JSON records into typed columns. All malformed records are synthetic."""

import gzip
import json
import random

import pytest

from playmart.model import TableSpec
from playmart.quality.profiles import detect_schema_drift
from playmart.sources.files import list_files, restore_files, write_json_lines
from playmart.sources.json_records import (
    LOG_SOURCE,
    SONG_SOURCE,
    JsonSource,
    extract_paths,
    parse_records,
    read_records,
)
from tests.support import (
    to_multiset,
    get_executed_plan,
    records,
    table,
    values,
    write_files,
)

INVALID_JSON_OBJECTS = [
    '{"ts": 1',
    '{"ts": 1} trailing',
    '{"ts": 1}{"ts": 2}',
    '{"ts": 1},{"ts": 2}',
    '{"ts": 1},null',
    '{"ts": 1}]}',
    '{"ts": 1}],"other":[2',
    '{"ts": 1}],"values":[{"ts": 2}',
    '{"ts": 1}],"checksum":0}',
    '{"ts": 1,}',
    '{"ts": 1}}',
    '{"ts": 1} junk }',
    '{"nested": {"ts": 1}',
    '{"nested": {}',
    '{"song": "cut}',
    '{"ts": 1}\x0c',
    '{"ts"}',
    "{,}",
    "{} {}",
    "}",
    "17 }",
    "{'ts': 1}",
    "{ts: 1}",
    '{"ts": 01}',
    '{"ignored": NaN}',
    '{"ignored": "raw\ttab"}',
    '{"song": "bad \\q}',
    '[{"ts": 1}]',
    "null",
    "17",
    '""',
    "plain text",
]


def parsed(spark, lines, source=LOG_SOURCE):
    return parse_records(records(spark, lines), source).orderBy("line_no").collect()


def test_invalid_json_objects_are_rejected_with_raw_text(spark):
    rows = parsed(spark, INVALID_JSON_OBJECTS)
    assert [(row.reason, row.bad_key, row.raw_text) for row in rows] == [
        ("not_object", None, t) for t in INVALID_JSON_OBJECTS
    ]


@pytest.mark.parametrize("path", ["$.ts", "$.nested.ts"])
def test_extract_paths_drops_invalid_json_objects(spark, path):
    assert (
        extract_paths(
            records(spark, [*INVALID_JSON_OBJECTS, "", " "]), {"ts": path}
        ).collect()
        == []
    )


@pytest.mark.parametrize("path", ["$.ts", "$.nested.ts"])
def test_validation_matches_strict_parser_on_fuzzed_records(spark, path):
    rng = random.Random(5)
    valid_json = '{"ts": 12, "a": [1.5, {"b": null}], "song": "x\\"}\\u00e9", "nested": {"ts": true}}'

    def mutate_record() -> str:
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([rng.randrange(len(text)), len(text)])
            text = (
                text[:offset]
                + rng.choice(["", *'{}[],:"\\ 0-'])
                + text[offset + rng.choice([0, 1, 1, 9]) :]
            )
        return text

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    lines = [mutate_record() for _ in range(10_000)]
    expected = [
        line_no for line_no, line in enumerate(lines, start=1) if is_json_object(line)
    ]
    assert (
        values(extract_paths(records(spark, lines), {"ts": path}), "line_no")
        == expected
    )


@pytest.mark.parametrize(
    "key, value, json_type",
    [
        ("other", json.dumps("x" * 21_000_000), "string"),
        ("other", "7" * 1_100, "number"),
        ("other", "[" * 11_000 + "]" * 11_000, "array"),
        ("other", '{"twice": 1, "twice": "]"}', "object"),
        ("k\u00e9" * 30_000, "null", "null"),
    ],
    ids=["large", "long number", "deep", "repeated key", "long key"],
)
def test_parsing_extraction_and_drift_detection_accept_extreme_unmapped_fields(
    spark, key, value, json_type
):
    valid_json = f'{{"a": {{"b": [1, "x"]}}, {json.dumps(key)}: {value}, "ts": 5}}'
    lines = [valid_json, f"{valid_json} }}"]
    assert [row.reason or row.ts for row in parsed(spark, lines)] == [5, "not_object"]
    paths = {"ts": "$.ts", "b": "$.a['b'][1]", "wrong_kind": "$.a.b.c"}
    assert extract_paths(records(spark, lines), paths).drop("path").collect() == [
        (1, "5", "x", None)
    ]
    drift_df = detect_schema_drift(records(spark, lines), LOG_SOURCE).filter(
        "json_type <> 'missing'"
    )
    actual = set(to_multiset(drift_df, "json_key", "json_type", "line_count"))
    assert actual == {("a", "object", 1), (key, json_type, 1), ("ts", "number", 1)}


def test_extraction_with_nested_paths_preserves_numeric_precision(spark):
    digits = "1234567890" * 4
    line = f'{{"id": {digits}, "a": {{"b": [-{digits}, 7.0]}}}}'
    extracted_df = extract_paths(
        records(spark, [line]),
        {"id": "$['id']", "first": "$.a.b[0]", "second": "$.a.b[1]"},
    )
    assert extracted_df.select("id", "first", "second").collect() == [
        (digits, f"-{digits}", "7.0")
    ]


def test_skips_blank_records_and_parses_padded_records(spark):
    assert [
        (row.line_no, row.ts)
        for row in parsed(spark, ["", " \t\r\x0b\x0c", ' {"ts": 5}\r'])
    ] == [(3, 5)]


def test_empty_object_parses_to_nulls(spark):
    empty_objects = ["{}", " { \t} "]
    assert [(row.reason, row.ts) for row in parsed(spark, empty_objects)] == [
        (None, None)
    ] * 2
    assert (
        values(
            extract_paths(records(spark, empty_objects), {"ts": "$.nested.ts"}), "ts"
        )
        == [None] * 2
    )


def test_strings_are_unescaped_without_trimming_and_blanks_become_null(spark):
    texts = [
        " padded ",
        "é😀\n",
        "\N{NO-BREAK SPACE}",
        "\x01",
        "",
        " \t\x0b",
        200,
        None,
    ]
    rows = parsed(spark, [json.dumps({"song": text}) for text in texts])
    assert [row.song for row in rows] == [
        " padded ",
        "é😀\n",
        "\N{NO-BREAK SPACE}",
        "\x01",
        None,
        None,
        "200",
        None,
    ]


def test_keys_are_case_sensitive_and_unmapped_keys_are_ignored(spark):
    (row,) = parsed(
        spark,
        [
            '{"userid": 1, "Ts": "x", "sessionId": 2, "error": [1], "nested": {"page": "Home"}}'
        ],
    )
    assert (row.userid, row.ts, row.sessionid, row.page, row.reason) == (
        None,
        None,
        2,
        None,
        None,
    )


@pytest.mark.parametrize(
    "source, key, fit, unfit",
    [
        (
            LOG_SOURCE,
            "ts",
            {
                "26": 26,
                '"-26"': -26,
                '""': None,
                '" "': None,
                "null": None,
                str(2**63 - 1): 2**63 - 1,
            },
            [
                "26.0",
                "1e3",
                '"+26"',
                '" 26"',
                '"26\\n"',
                '"026"',
                '"２６"',
                "true",
                "[26]",
                "{}",
                str(2**63),
            ],
        ),
        (
            SONG_SOURCE,
            "year",
            {"0": 0, str(2**31 - 1): 2**31 - 1},
            [str(2**31), "1999.5"],
        ),
        (
            LOG_SOURCE,
            "length",
            {"3": 3.0, '"1.5"': 1.5, "-1E-2": -0.01, "182.23028": 182.23028},
            [
                '"NaN"',
                '"Infinity"',
                "1e999",
                '"1d"',
                '".5"',
                '"0x10"',
                '"3:41"',
                "false",
            ],
        ),
    ],
)
def test_numbers_are_validated_against_column_type(spark, source, key, fit, unfit):
    rows = parsed(spark, [f'{{"{key}": {text}}}' for text in [*fit, *unfit]], source)
    expected = [(value, None, None) for value in fit.values()] + [
        (None, "bad_number", key)
    ] * len(unfit)
    assert [(row[key], row.reason, row.bad_key) for row in rows] == expected


def test_reports_alphabetically_first_invalid_key(spark):
    assert (
        parsed(spark, ['{"userId": "x", "ts": "x", "sessionId": "x"}'])[0].bad_key
        == "sessionId"
    )


def test_source_maps_nested_paths_to_typed_columns(spark):
    spec = TableSpec("clients", {"page": "string", "net": "string", "width": "int"})
    source = JsonSource(
        "clients",
        spec,
        (),
        {"net": "$.client['net type']", "width": "$.client.screen[0]"},
    )
    lines = [
        '{"page": "Home", "client": {"net type": "wifi", "screen": [390]}}',
        '{"client": {"screen": ["wide"]}}',
    ]
    rows = [
        (row.page, row.net, row.width, row.bad_key)
        for row in parsed(spark, lines, source)
    ]
    assert rows == [
        ("Home", "wifi", 390, None),
        (None, None, None, "$.client.screen[0]"),
    ]


def test_top_level_paths_are_validated_like_plain_keys(spark):
    source = JsonSource(
        "pairs",
        TableSpec("pairs", {"a": "int", "b": "int"}),
        (),
        {"a": "$.x", "b": "$['y z']"},
    )
    rows = parsed(spark, ['{"x": 1, "y z": 2}', '{"x": 1, "y z": 2.0}'], source)
    assert [(row.a, row.b, row.reason) for row in rows] == [
        (1, 2, None),
        (1, None, "bad_number"),
    ]


def test_records_are_parsed_once_regardless_of_filters(spark):
    records_df = spark.range(3).selectExpr(
        "'a' AS path", "id AS line_no", "string(id) AS record"
    )
    assert (
        get_executed_plan(
            parse_records(records_df, LOG_SOURCE).filter("reason IS NULL AND ts > 0")
        ).count("from_json(")
        == 1
    )
    assert (
        get_executed_plan(extract_paths(records_df, {"a": "$.a", "b": "$.b.c"})).count(
            "parseJson"
        )
        == 1
    )


def test_json_lines_round_trip_preserves_records(spark, tmp_path):
    lines = ["a", "", " é ", "a", '"quoted",\\']
    records_df = records(spark, lines, "x/1.json").union(
        records(spark, lines, "y/z/2.json")
    )
    folder = write_json_lines(records_df, str(tmp_path / "delivery"))
    assert values(read_records(spark, folder), "record") == sorted(lines * 2)


def test_parses_multiline_json_document(spark, tmp_path):
    (tmp_path / "song.json").write_text(
        json.dumps({"song_id": "S1", "year": 0}, indent=2)
    )
    songs_df = parse_records(
        read_records(spark, str(tmp_path), whole_files=True), SONG_SOURCE
    )
    assert songs_df.select("song_id", "year", "reason").collect() == [("S1", 0, None)]


def test_restored_files_preserve_line_order_and_are_listed_by_prefix(spark, tmp_path):
    rows = [
        ("log/a b/1.json", 10, "é"),
        ("log/a b/1.json", 2, ""),
        ("log.gz", 1, "x"),
        ("song/2.json", 1, "y"),
    ]
    root = tmp_path / "with space"
    restore_files(
        table(spark, "path string, line_no bigint, record string", rows), str(root)
    )
    (root / "log" / "_SUCCESS").write_text("done")

    assert (root / "log/a b/1.json").read_bytes() == "\né\n".encode()
    assert set(to_multiset(list_files(spark, str(root), "log"))) == {
        ("log/a b/1.json", "log/a b", 4),
        ("log.gz", "", 2),
    }


def test_lists_and_reads_hidden_files_except_metadata_and_temp_files(spark, tmp_path):
    data_files = ["log/a.json", "log/_late/b.json", "log/_c.json"]
    data_files += ["log/x [1]/.d/_e/f.json", "log/_day=1/g.json", "log/_day=1/_h"]
    excluded_files = [
        "log/_SUCCESS",
        "log/_late/.x.json.crc",
        "log/_temporary/0/part.json",
        "log/.1f.pending",
        "song/_i.json",
    ]
    write_files(tmp_path, {name: f"{name}\n" for name in data_files + excluded_files})
    files_df = list_files(spark, str(tmp_path), "lo")
    assert to_multiset(files_df, "path", "size_bytes") == {
        (name, len(name) + 1): 1 for name in data_files
    }
    assert values(list_files(spark, str(tmp_path), "log/_la"), "path") == [
        "log/_late/b.json"
    ]

    (tmp_path / "log/_packed.json.gz").write_bytes(gzip.compress(b"one\n\ntwo"))
    assert values(read_records(spark, str(tmp_path / "log")), "record") == sorted(
        [*data_files, "one", "", "two"]
    )


def test_folders_outside_the_prefix_are_not_indexed(spark, tmp_path):
    write_files(tmp_path, {"log/a.json": "a", "song/b.json": "b"})
    assert list_files(spark, str(tmp_path), "log").inputFiles() == [
        (tmp_path / "log/a.json").as_uri()
    ]
    assert list_files(spark, str(tmp_path), "none").isEmpty()


def test_restore_files_rejects_existing_target_and_path_traversal(spark, tmp_path):
    with pytest.raises(FileExistsError):
        restore_files(records(spark, ["x"]), str(tmp_path))
    with pytest.raises(Exception, match="leaves the folder"):
        restore_files(records(spark, ["x"], "../outside.json"), str(tmp_path / "root"))
    assert not (tmp_path / "outside.json").exists()
