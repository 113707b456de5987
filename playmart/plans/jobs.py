"""Named load jobs. Each reads a dataset folder and writes to a new warehouse, leaving the dataset unchanged."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.events import filter_play_events
from playmart.model import (
    ARTISTS,
    DECLARED_TABLES,
    DIMENSIONS,
    EVENT_KEYS,
    SONG_KEYS,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.operators.joins import union_all
from playmart.plans import (
    dimensions,
    erasure,
    export,
    load,
    maintenance,
    songplays,
    staging,
    summaries,
    users,
)
from playmart.plans.drill import SimulatedLoadFailure, FaultInjectingWarehouse
from playmart.plans.validated import load_validated
from playmart.runtime import new_scratch_path, map_concurrently, run_concurrently
from playmart.sources.dataset import Dataset
from playmart.sources.files import write_json_lines
from playmart.sources.json_records import (
    LOG_SOURCE,
    SONG_SOURCE,
    JsonSource,
    read_records,
)
from playmart.sources.warehouse import Warehouse

ERASURE_CUTOFF = datetime(2020, 12, 1)


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from the archived JSON; return each stored play with its dimension attributes."""
    warehouse = Warehouse.scratch(spark)
    load.full_load(warehouse, *_prepare_source_folders(Dataset(spark, data_dir)))
    wide_plays = export.denormalize_plays(
        warehouse.read(SONGPLAYS), *map(warehouse.read, DIMENSIONS)
    )
    dimension_columns = (
        *users.USER_ATTRIBUTES,
        "user_level",
        "title",
        "artist_name",
        "hour",
        "week",
        "weekday",
    )
    return wide_plays.select(*SONGPLAYS.columns, *dimension_columns)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived JSON into a copy of the existing star schema; return a change summary per table."""
    dataset = Dataset(spark, data_dir)
    warehouse, source_folders = run_concurrently(
        spark,
        lambda: dataset.working_copy(*STAR_TABLES, by_day=False),
        lambda: _prepare_source_folders(dataset),
    )
    snapshot_before = warehouse.snapshot(STAR_TABLES)
    written_rows = load.load_folders(warehouse, *source_folders)
    return summaries.summarise_load(
        snapshot_before, warehouse.snapshot(STAR_TABLES), written_rows[SONGPLAYS.name]
    )


def warehouse_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches sequentially; return each play with its batch number and its user's final level."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inserted_batches = [
        warehouse.read(SONGPLAYS).selectExpr("*", "int(NULL) AS batch_no")
    ]
    for batch_no, staged_dfs in load.iter_batches(
        *map(dataset.deliveries, STAGING_TABLES)
    ):
        written_rows = load.load_star(warehouse, *staged_dfs)
        inserted_batches.append(
            written_rows[SONGPLAYS.name].withColumn("batch_no", F.lit(batch_no))
        )
    plays = export.with_user(union_all(inserted_batches), warehouse.read(USERS))
    return plays.select(*SONGPLAYS.columns, "batch_no", "user_level")


def warehouse_all_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user events from all pages as fact rows, populating the time dimension from the logs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    options = load.LoadOptions(page=None, time_from_log=True)
    load.load_star(
        warehouse, dataset.read(STAGING_LOGS), dataset.read(STAGING_SONGS), options
    )
    plays_with_calendar = export.with_calendar(
        warehouse.read(SONGPLAYS), warehouse.read(TIME)
    )
    return export.with_user(plays_with_calendar, warehouse.read(USERS)).select(
        *SONGPLAYS.columns, "user_level", "day", "weekday"
    )


def warehouse_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema that satisfies every declared constraint; return its plays with concatenated ids."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_validated(warehouse, dataset.read(STAGING_LOGS), dataset.read(STAGING_SONGS))
    return export.with_user(warehouse.read(SONGPLAYS), warehouse.read(USERS)).select(
        *SONGPLAYS.columns, "user_level"
    )


def warehouse_erase_listeners(
    spark: SparkSession, data_dir: str, cutoff: datetime = ERASURE_CUTOFF
) -> DataFrame:
    """Erase users who have been inactive since the cutoff; return a report of each user's deleted and remaining data."""
    warehouse = Dataset(spark, data_dir).working_copy(STAGING_LOGS, SONGPLAYS, USERS)
    report = erasure.erase_inactive_listeners(warehouse, cutoff)
    warehouse.remove_old_versions()
    return report


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse; return the columns of the recreated tables with row counts before and after."""
    warehouse = Dataset(spark, data_dir).working_copy(*DECLARED_TABLES, by_day=False)
    snapshot_before = warehouse.snapshot(DECLARED_TABLES)
    warehouse.reset()
    return summaries.summarise_reset(
        snapshot_before, warehouse.snapshot(DECLARED_TABLES)
    )


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the fact table write and rerun the load; return the row counts after each run."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "warehouse")
    with suppress(SimulatedLoadFailure):
        load.load_star(
            FaultInjectingWarehouse(spark, path),
            dataset.read(STAGING_LOGS),
            dataset.read(STAGING_SONGS),
        )
    warehouse = Warehouse(spark, path)
    after_failure = warehouse.snapshot(STAR_TABLES)
    load.load_star(warehouse, dataset.read(STAGING_LOGS), dataset.read(STAGING_SONGS))
    after_restart = warehouse.snapshot(STAR_TABLES)
    return summaries.count_rows_by_table(
        {"rows_after_stop": after_failure, "rows_after_restart": after_restart}
    )


def stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived log lines from JSON files; return the staging table."""
    return _stage_from_files(LOG_SOURCE, Dataset(spark, data_dir).log_records())


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived song documents from JSON files; return the staging table."""
    return _stage_from_files(SONG_SOURCE, Dataset(spark, data_dir).song_records())


def stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the archived records that cannot be read; return them with their place and the reason."""
    dataset = Dataset(spark, data_dir)
    source_batches = [
        (LOG_SOURCE, dataset.log_records()),
        (SONG_SOURCE, dataset.song_records()),
    ]
    return staging.quarantine_records(Warehouse.scratch(spark), source_batches)


def stage_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each archived log file atomically; return the outcome per file."""
    return staging.stage_files_atomically(
        Warehouse.scratch(spark), LOG_SOURCE, Dataset(spark, data_dir).log_records()
    )


def staging_null_key_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with null keys from both staging tables; return the deleted row count per key column."""
    warehouse = Dataset(spark, data_dir).working_copy(*STAGING_TABLES)
    delete_args = [
        (warehouse.table(STAGING_LOGS), EVENT_KEYS, 1),
        (warehouse.table(STAGING_SONGS), SONG_KEYS, 1 + len(EVENT_KEYS)),
    ]
    return union_all(
        map_concurrently(
            spark, lambda args: maintenance.delete_null_keys(*args), delete_args
        )
    )


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the users dimension from the staged plays; return the full table."""
    dataset = Dataset(spark, data_dir)
    return load.load_users(dataset.working_copy(USERS), dataset.read(STAGING_LOGS))


def users_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users batch by batch; return each user with the number of batches that changed their level."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(USERS)
    current_users = warehouse.read(USERS)
    level_changes = [current_users.select("user_id").filter("false")]
    for _, (logs,) in load.iter_batches(dataset.deliveries(STAGING_LOGS)):
        previous_users = current_users
        current_users = load.load_users(warehouse, logs)
        level_changes.append(users.find_level_changes(previous_users, current_users))
    update_counts = (
        union_all(level_changes)
        .groupBy("user_id")
        .agg(F.expr("int(count(*)) AS level_updates"))
    )
    return current_users.join(update_counts, "user_id", "left").fillna(
        0, ["level_updates"]
    )


def users_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how an upsert would affect each user in the staged plays, without writing."""
    dataset = Dataset(spark, data_dir)
    return users.preview_changes(
        filter_play_events(dataset.read(STAGING_LOGS)), dataset.read(USERS)
    )


def songs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one row for each new staged song; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    return dimensions.draft_songs(
        dataset.working_copy(SONGS), dataset.read(STAGING_SONGS)
    ).commit()


def songs_all_versions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every distinct version of each new staged song; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    return dimensions.draft_songs(
        dataset.working_copy(SONGS), dataset.read(STAGING_SONGS), all_versions=True
    ).commit()


def artists_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one row for each new staged artist; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    return dimensions.draft_artists(
        dataset.working_copy(ARTISTS), dataset.read(STAGING_SONGS)
    ).commit()


def artists_all_versions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every distinct version of each new staged artist; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    return dimensions.draft_artists(
        dataset.working_copy(ARTISTS), dataset.read(STAGING_SONGS), all_versions=True
    ).commit()


def songplays_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged plays missing from the fact table; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SONGPLAYS, by_day=False)
    return load.load_songplays(
        warehouse,
        dataset.read(STAGING_LOGS),
        dataset.read(SONGS),
        dataset.read(ARTISTS),
    )


def songplays_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the staging tables alone, matching against every staged version of a song."""
    dataset = Dataset(spark, data_dir)
    staged_songs = dataset.read(STAGING_SONGS)
    catalogue = dimensions.extract_songs(staged_songs), dimensions.extract_artists(
        staged_songs
    )
    return load.load_songplays(
        Warehouse.scratch(spark), dataset.read(STAGING_LOGS), *catalogue
    )


def songplay_concat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged play an id that concatenates its row number and epoch milliseconds."""
    return songplays.with_concatenated_ids(
        filter_play_events(Dataset(spark, data_dir).read(STAGING_LOGS))
    )


def time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the play timestamps missing from the time dimension; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    time_table = dataset.working_copy(TIME, by_day=False).table(TIME)
    return dimensions.draft_time(time_table, dataset.read(SONGPLAYS)).commit()


def time_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all user event timestamps missing from the time dimension; return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    return load.load_time_from_logs(
        dataset.working_copy(TIME, by_day=False), dataset.read(STAGING_LOGS)
    )


def time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rows whose calendar fields don't match their timestamp; return the repaired rows."""
    return maintenance.repair_calendar(
        Dataset(spark, data_dir).working_copy(TIME).table(TIME)
    )


def songplays_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored plays; return the fact table."""
    return maintenance.remove_repeats(
        Dataset(spark, data_dir).working_copy(SONGPLAYS).table(SONGPLAYS)
    )


def songs_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the songs dimension, keeping the minimum row per primary key; return the table."""
    return maintenance.remove_repeats(
        Dataset(spark, data_dir).working_copy(SONGS).table(SONGS)
    )


def artists_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the artists dimension, keeping the minimum row per primary key; return the table."""
    return maintenance.remove_repeats(
        Dataset(spark, data_dir).working_copy(ARTISTS).table(ARTISTS)
    )


def songplays_backfill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the song and artist ids of unmatched plays from the staged songs; return the updated rows."""
    dataset = Dataset(spark, data_dir)
    fact_table = dataset.working_copy(SONGPLAYS).table(SONGPLAYS)
    return maintenance.backfill_song_ids(
        fact_table, dataset.read(STAGING_LOGS), dataset.read(STAGING_SONGS)
    )


def songplays_sorted_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table sorted by id; return daily checksums to verify that no data was lost."""
    fact_table = (
        Dataset(spark, data_dir).working_copy(SONGPLAYS, by_day=False).table(SONGPLAYS)
    )
    return maintenance.compute_daily_checksums(maintenance.rewrite_sorted(fact_table))


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table joined to all four dimensions, partitioned by month; return the exported rows."""
    dataset = Dataset(spark, data_dir)
    wide_plays = export.denormalize_plays(
        dataset.read(SONGPLAYS), *map(dataset.read, DIMENSIONS)
    )
    return export.export_by_month(Warehouse.scratch(spark), wide_plays)


def _write_scratch_files(records: DataFrame) -> str:
    return write_json_lines(records, new_scratch_path(records.sparkSession, "delivery"))


def _prepare_source_folders(dataset: Dataset) -> list[str]:
    return map_concurrently(
        dataset.spark,
        _write_scratch_files,
        [dataset.log_records(), dataset.song_records()],
    )


def _stage_from_files(source: JsonSource, records: DataFrame) -> DataFrame:
    spark = records.sparkSession
    return staging.stage(
        Warehouse.scratch(spark),
        [(source, read_records(spark, _write_scratch_files(records)))],
    )[0]
