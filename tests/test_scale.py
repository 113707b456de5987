"""Scalability tests that reproduce cluster behaviour on small data by lowering Spark's thresholds."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playmart import runtime
from playmart.events import TRACK_COLUMNS, distinct_plays
from playmart.functions.instants import (
    DAY_MS,
    HOUR_MS,
    epoch_ms_to_timestamp,
    period_no,
)
from playmart.jobs import JOBS
from playmart.matching.diagnosis import match_on_concat_key
from playmart.model import ARTISTS, SONGPLAYS, SONGS, STAGING_LOGS, TIME
from playmart.operators import joins
from playmart.operators.cooccurrence import find_top_partners
from playmart.operators.joins import HotKeySalts, lookup
from playmart.operators.pruning import TimeRanges
from playmart.operators.ranking import add_row_numbers, min_row_per_key
from playmart.operators.sequences import with_previous
from playmart.plans import maintenance
from playmart.plans.dimensions import draft_time
from playmart.plans.export import with_song
from playmart.plans.songplays import draft_songplays
from tests.support import (
    to_multiset,
    make_event,
    get_executed_plan,
    create_df,
    count_scanned_rows,
    count_shuffled_rows,
    settings,
    make_song_record,
    make_songplay,
    table,
    values,
)

ROW_COUNT = 90_000
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with Spark configured to treat every table as large."""
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield spark.range(0, ROW_COUNT, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS k", "id", "md5(string(id)) AS text"
        )


def get_max_partition_size(df) -> int:
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_aggregate_splits_skewed_partition(skewed, how):
    counts_df = skewed.groupBy("k").count()
    assert "skew=true" in get_executed_plan(
        lookup(skewed, counts_df, ["k"], how).selectExpr("max(hash(*))")
    )
    # This is why lookup exists: AQE does not split the skewed partition in the equivalent plain join.
    assert "skew=true" not in get_executed_plan(
        skewed.join(counts_df, "k", how).selectExpr("max(hash(*))")
    )


@pytest.mark.parametrize("hot_key", ["k", "nullif(k, 0)"])
def test_salting_distributes_hot_key_without_aqe_and_preserves_results(
    spark, skewed, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    df = skewed.withColumn("k", F.expr(hot_key))
    lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr("id AS k", "-id AS found")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = HotKeySalts(df, ["k"]).lookup(df, lookup_df)
        assert get_max_partition_size(salted_df) < ROW_COUNT / 5
        assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "k", "left"))


def test_grouped_lookup_uses_one_shuffle_and_distributes_hot_key(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    lengths_expr = "array(0D, -0D, double('NaN'), NULL, 1D)"
    events_df = skewed.selectExpr(
        "id % 45000 AS ts",
        "id AS sessionid",
        "string(k % 3000) AS song",
        f"{lengths_expr}[int(k % 5)] AS length",
        *(
            f"'any' AS {column}"
            for column in ("userid", "level", "location", "useragent", "artist")
        ),
    )
    songs_df = spark.range(0, 3000, 2).selectExpr(
        "string(id) AS song",
        "'any' AS artist",
        f"abs({lengths_expr}[int(id % 5)]) AS length",
        "id AS found",
    )
    plays_df = HotKeySalts(events_df, TRACK_COLUMNS).lookup_grouped(
        events_df, distinct_plays, songs_df
    )
    assert (
        count_shuffled_rows(spark, plays_df.write.format("noop").mode("append").save)
        < 1.05 * ROW_COUNT
    )
    assert get_max_partition_size(plays_df) < ROW_COUNT / 2 / 5
    expected_df = lookup(distinct_plays(events_df), songs_df, TRACK_COLUMNS)
    columns = ("ts", "song", "sessionid", "found")
    assert to_multiset(plays_df, *columns) == to_multiset(expected_df, *columns)


def test_unmatched_plays_do_not_skew_song_join(spark, skewed):
    plays_df = skewed.selectExpr(
        "id AS songplay_id", "if(k = 0, 'None', string(k)) AS song_id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_size(
                with_song(plays_df, create_df(spark, SONGS, [make_song_record()]))
            )
            < ROW_COUNT / 5
        )


def test_min_row_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(min_row_per_key(skewed, ["k"]).agg(F.max("text")))
    assert re.search(
        r"Exchange hashpartitioning\(k#.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_row_numbering_splits_leading_column_ties_across_partitions(skewed):
    assert (
        get_max_partition_size(add_row_numbers(skewed.orderBy("k", "id"), "n"))
        < ROW_COUNT / 5
    )


def test_row_numbers_are_stable_and_reliably_checkpointed(spark):
    numbered_df = add_row_numbers(
        spark.range(100).selectExpr("reflect('java.util.UUID', 'randomUUID') AS token"),
        "n",
    )
    assert numbered_df.collect() == numbered_df.select("*").collect()
    assert "ReliableCheckpointRDD" in numbered_df.rdd.toDebugString().decode()


def test_with_previous_splits_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_size(
            with_previous(skewed, ["k"], "id", period_no("id", 1_000), "text")
        )
        < ROW_COUNT / 5
    )


def test_batch_with_late_row_scans_only_matching_fact_partitions(spark, warehouse):
    play = create_df(spark, SONGPLAYS, [make_songplay()]).first().asDict()
    hourly_plays_df = spark.range(0, 20 * 24, 1, 20).withColumns(
        {column: F.lit(value) for column, value in play.items()}
    )
    fact_table = warehouse.table(SONGPLAYS)
    fact_table.append(
        hourly_plays_df.withColumn(
            "start_time", epoch_ms_to_timestamp(f"id * {HOUR_MS}")
        )
    )

    batch_df = table(
        spark, "ts bigint", [(DAY_MS,), (19 * DAY_MS,), (19 * DAY_MS + HOUR_MS,)]
    )
    pruned_df = fact_table.read(during=TimeRanges.of(batch_df, "ts"))
    assert pruned_df.count() == 3
    assert count_scanned_rows(pruned_df) == 2 * 24
    assert {uri.split("/")[-2] for uri in pruned_df.inputFiles()} == {
        "_part=1",
        "_part=19",
    }


def test_single_row_repair_after_compaction_rewrites_only_affected_partition(
    spark, warehouse
):
    time_table = warehouse.table(TIME)
    for offset in range(2):
        draft_time(
            time_table,
            spark.range(5).select(
                epoch_ms_to_timestamp(f"id * {DAY_MS} + {offset}").alias("start_time")
            ),
        ).commit()
    time_table.append(
        time_table.read()
        .filter("day = 3")
        .limit(1)
        .withColumn("start_time", epoch_ms_to_timestamp(f"{3 * DAY_MS} + 5"))
    )
    maintenance.compact(time_table)
    compacted_files = set(time_table.read().inputFiles())

    assert maintenance.repair_calendar(time_table).count() == 1
    assert len(compacted_files) == 5
    assert [
        uri.split("/")[-2]
        for uri in compacted_files - set(time_table.read().inputFiles())
    ] == ["_part=3"]
    assert time_table.read().count() == 11


def test_plays_newer_than_fact_table_skip_comparison_shuffle(spark, warehouse):
    warehouse.table(SONGPLAYS).append(create_df(spark, SONGPLAYS, [make_songplay()]))
    logs_df = create_df(
        spark,
        STAGING_LOGS,
        [make_event(ts=make_event()["ts"] + offset) for offset in range(-9, 5_000)],
    )
    catalogue_dfs = create_df(spark, SONGS, [make_song_record()]), create_df(
        spark, ARTISTS, [{"artist_id": "A1", "name": "Band"}]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: draft_songplays(warehouse, logs_df, *catalogue_dfs).commit()
        )
    # One shuffle for deduplication and the song lookup, and one for row numbering.
    assert 2 * 5_000 < shuffled_rows < 2.1 * 5_000
    assert (
        warehouse.table(SONGPLAYS).head.greatest_key
        == warehouse.read(SONGPLAYS).count()
        == 5_009
    )


@pytest.mark.parametrize("names, songs, most", [(9, 200, 1.5), (100, 200, 2.5)])
def test_concat_key_match_shuffle_is_bounded_with_many_artist_names_and_long_title(
    spark, names, songs, most
):
    def measure_shuffled_rows(name_count: int, title: str) -> int:
        logs = [
            make_event(song=f"Tune {n}", length=200 + n / 2_000) for n in range(2_000)
        ] + [make_event(song=title)]
        song_records = [
            make_song_record(
                song_id=f"S{n}",
                artist_id=f"A{max(n, songs)}",
                title=f"Tune {n}",
                duration=200 + n / 2_000,
            )
            for n in range(2_000)
        ]
        artists = [{"artist_id": f"A{n}", "name": "Band"} for n in range(2_000)]
        artists += [
            {"artist_id": f"A{songs}", "name": f"Band {n}"}
            for n in range(name_count - 1)
        ]
        input_dfs = (
            create_df(spark, STAGING_LOGS, logs),
            create_df(spark, SONGS, song_records),
            create_df(spark, ARTISTS, artists),
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return count_shuffled_rows(
                spark, lambda: match_on_concat_key(*input_dfs).collect()
            )

    assert measure_shuffled_rows(names, "la" * 20_000) < most * measure_shuffled_rows(
        1, "la"
    )


def test_top_partner_pruning_is_exact_and_reduces_shuffle_for_overlapping_long_sessions(
    spark,
):
    def run_top_partners(artist_count: int, **options) -> tuple:
        rng, results = random.Random(0), []
        popularity = [
            1 / rank for rank in rng.sample(range(1, artist_count + 1), artist_count)
        ]
        plays = [
            (session, i)
            for session in range(20)
            for i in rng.choices(range(artist_count), popularity, k=artist_count)
        ]
        df = table(spark, "g int, i int", plays)
        return (
            count_shuffled_rows(
                spark,
                lambda: results.append(
                    to_multiset(find_top_partners(df, ["g"], "i", 10, **options))
                ),
            ),
            results,
        )

    (pruned_shuffled_rows, actual), (unpruned_shuffled_rows, expected) = (
        run_top_partners(4_000),
        run_top_partners(4_000, large_group=10**6),
    )
    assert actual == expected
    assert pruned_shuffled_rows < unpruned_shuffled_rows / 3
    assert run_top_partners(8_000)[0] < 2.5 * pruned_shuffled_rows


def test_intermediate_files_are_deleted_on_context_exit(spark):
    def list_part_files() -> set[Path]:
        return {
            path
            for path in Path(
                runtime.get_shared_folder(spark).removeprefix("file:")
            ).rglob("part-*")
        }

    retained_df = runtime.materialize(spark.range(3))
    files_before = list_part_files()
    with pytest.raises(ZeroDivisionError), runtime.dropping_intermediates():
        runtime.run_concurrently(
            spark,
            lambda: runtime.materialize(spark.range(3)),
            lambda: runtime.checkpoint(spark.range(3)),
        )
        assert len({path.parent for path in list_part_files() - files_before}) == 2
        raise ZeroDivisionError
    assert list_part_files() <= files_before
    assert retained_df.count() == 3


@pytest.mark.parametrize(
    "name, filters, columns",
    [
        (
            "users_change_preview",
            "EqualTo(page,NextSong)",
            "firstname gender lastname level page sessionid ts userid",
        ),
        (
            "peak_concurrent_plays",
            "GreaterThan(length,0.0)",
            "length page sessionid ts userid",
        ),
        ("top_songs", "Not(EqualTo(song_id,None))", "user_id level song_id"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_root, name, filters, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_executed_plan(JOBS[name](spark, str(data_root / "sf0.001")))
    (scan,) = [
        line
        for line in plan.splitlines()
        if re.search(r"(staging_logs|dw_songplays)\.parquet", line)
    ]
    assert filters in scan.partition("PushedFilters")[2]
    assert re.findall(r"(\w+):\w", scan.partition("ReadSchema")[2]) == columns.split()


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    runtime.get_shared_folder(spark)
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        runtime.SHARED_FOLDER_SETTING: str(tmp_path),
    }
    with settings(spark, conf):
        files = runtime.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
