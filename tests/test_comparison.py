"""Tests that star schema comparison shuffles each row only once and handles skewed keys."""

from collections import Counter

import pytest

from playmart.model import SONGS, STAR_TABLES
from playmart.quality import comparison
from playmart.quality.comparison import DIFFERENCES, compare_star_schemas
from playmart.sources.tables import create_empty_df
from tests.support import to_multiset, count_shuffled_rows, settings, table


def make_star_tables(songs_df) -> dict:
    return {
        spec.name: create_empty_df(songs_df.sparkSession, spec) for spec in STAR_TABLES
    } | {SONGS.name: songs_df}


def test_rows_are_not_shuffled_per_column(spark, warehouse):
    songs_df = spark.range(5_000).selectExpr(
        "string(id) AS song_id",
        "'Tune' AS title",
        "'A1' AS artist_id",
        "int(id) AS year",
        "double(id) AS duration",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_count = count_shuffled_rows(
            spark,
            lambda: compare_star_schemas(
                make_star_tables(songs_df), make_star_tables(songs_df), warehouse
            ),
        )
    # Expect two shuffle records per input row on each side: the row itself and its key hash.
    assert shuffled_count < 2.1 * 10_000


@pytest.mark.parametrize("gathered_rows", [2, 100])
def test_comparison_result_is_independent_of_skew_threshold(
    spark, warehouse, monkeypatch, gathered_rows
):
    monkeypatch.setattr(comparison, "GATHERED_ROWS", gathered_rows)
    nan = float("nan")
    stored = [
        *[("same", None, "A", 1, 0.0)] * 3,
        (None, "a", "A", 1, nan),
        *[("gone", "a", "A", 1, 1.0)] * 3,
    ]
    rebuilt = [
        ("same", None, "A", 1, -0.0),
        (None, "a", "A", 1, nan),
        (None, None, "A", 1, nan),
    ]
    sides = [*stored, ("aged", "a", "A", 1, -0.0)], [
        *rebuilt,
        ("aged", "a", "A", 2, 0.0),
    ]
    counts_df = compare_star_schemas(
        *(make_star_tables(table(spark, SONGS.ddl, rows)) for rows in sides), warehouse
    )

    mismatch_counts = {"title": 1, "artist_id": 0, "year": 1, "duration": 0}
    expected = [
        ("songs", column, 1, 0, 3, key_count)
        for column, key_count in mismatch_counts.items()
    ]
    assert to_multiset(counts_df.filter("table_name = 'songs'")) == Counter(expected)
    differences_df = warehouse.read(DIFFERENCES)
    actual_df = differences_df.selectExpr(
        "get_json_object(key, '$.song_id')", "side", "array_join(differing_columns, '')"
    )
    assert to_multiset(actual_df) == {
        ("gone", "stored", ""): 3,
        (None, "stored", "title"): 1,
        (None, "rebuilt", "title"): 2,
        ("aged", "stored", "year"): 1,
        ("aged", "rebuilt", "year"): 1,
    }
