"""Run the streams against a live landing zone of JSON files."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.model import REJECTED_RECORDS, TableSpec
from playmart.operators.constraints import require_no_violations
from playmart.operators.joins import union_all
from playmart.plans.load import LoadOptions
from playmart.runtime import materialize, map_concurrently
from playmart.sources.folders import Folder
from playmart.sources.hidden import RECORD_SCHEMA, copy_hidden_records
from playmart.sources.intake import relay_new_files, supports_distributed_listing
from playmart.sources.json_records import (
    BATCH_BYTES,
    LOG_SOURCE,
    SONG_SOURCE,
    parse_records,
    stream_records,
)
from playmart.sources.warehouse import Warehouse
from playmart.streaming import activity, loads
from playmart.streaming.epochs import Epoch, BatchHandler, start_periodic_query, start

_COLLECTED_SONGS = "gathered-songs"


@dataclass(frozen=True)
class Landing:
    """The landing folders, and the maximum number of bytes that a micro-batch reads from each."""

    spark: SparkSession
    log_folder: str
    song_folder: str | None = None
    batch_bytes: int = BATCH_BYTES


@dataclass(frozen=True)
class StreamSpec:
    """Configuration for how a stream processes each micro-batch.

    step: the handler that applies the micro-batch to the warehouse.
    typed: builds the handler's input from the parsed logs, and songs if they are read. None passes the raw records.
    reads_songs: whether the stream also reads the song folder.
    takes_options: whether the handler accepts a :class:`LoadOptions` parameter.
    """

    step: BatchHandler
    typed: Callable[..., DataFrame] | None = lambda logs_df: logs_df
    reads_songs: bool = False
    takes_options: bool = False


STREAMS = {
    "warehouse": StreamSpec(
        loads.load_new_files, None, reads_songs=True, takes_options=True
    ),
    "star": StreamSpec(
        loads.keep_star_current,
        loads.logs_and_songs,
        reads_songs=True,
        takes_options=True,
    ),
    "staging": StreamSpec(loads.stage_log_records, None, takes_options=True),
    "songplays": StreamSpec(loads.load_plays, takes_options=True),
    "user-levels": StreamSpec(loads.track_user_levels),
    "late-matches": StreamSpec(
        loads.match_late_songs, loads.plays_and_songs, reads_songs=True
    ),
    "hourly-plays": StreamSpec(activity.count_hourly_plays),
    "trending-songs": StreamSpec(activity.count_window_plays),
    "visits": StreamSpec(activity.merge_visits),
}

# Readers for the current state of the streams that store incremental changes, keyed by view name.
CURRENT_VIEWS = {
    "user_levels": loads.current_levels,
    "hourly_plays": activity.hourly_plays,
    "trending_songs": activity.trending_songs,
    "visits": activity.current_visits,
}


def follow(
    name: str,
    landing: Landing,
    warehouse: Warehouse,
    progress: str,
    every: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Start one of :data:`STREAMS`; see :func:`playmart.streaming.epochs.start` for ``progress`` and ``every``.

    Hidden files are discovered at startup and, for a long-running stream, after each micro-batch.
    Each song arrives in its own file, so Spark tasks collect the new ones before each scan for logs.
    """
    spec = STREAMS[name]
    source_folders = {LOG_SOURCE.name: landing.log_folder}
    if spec.reads_songs:
        if landing.song_folder is None:
            raise ValueError("this stream needs a folder of songs")
        source_folders[SONG_SOURCE.name] = landing.song_folder
    checkpoint = Folder(landing.spark, progress)
    uses_task_discovery = spec.reads_songs and _uses_task_file_discovery(
        landing, checkpoint
    )
    if uses_task_discovery:
        if every:
            start_query = functools.partial(
                follow, name, landing, warehouse, progress, None, options
            )
            return start_periodic_query(start_query, warehouse, progress, every, name)
        del source_folders[SONG_SOURCE.name]
    relay_folders = {
        source: Folder(landing.spark, checkpoint.path(f"hidden-{source}")).ensure()
        for source in source_folders
    }
    if uses_task_discovery:
        relay_folders[SONG_SOURCE.name] = Folder(
            landing.spark, checkpoint.path(_COLLECTED_SONGS)
        ).ensure()
        relay_new_files(
            landing.spark,
            Folder(landing.spark, landing.song_folder),
            relay_folders[SONG_SOURCE.name],
        )
    handler = (
        functools.partial(spec.step, options=options)
        if spec.takes_options
        else spec.step
    )

    def copy_hidden_files() -> None:
        for source, folder in source_folders.items():
            copy_hidden_records(landing.spark, folder, relay_folders[source])

    def process_batch(
        warehouse: Warehouse, records_df: DataFrame, epoch: Epoch
    ) -> None:
        batch_df = (
            spec.typed(
                *_parse_and_quarantine(name, warehouse, records_df, epoch, options)
            )
            if spec.typed
            else records_df
        )
        handler(warehouse, batch_df, epoch)
        if every:
            copy_hidden_files()

    copy_hidden_files()
    return start(
        _read_raw_stream(landing, source_folders, relay_folders),
        process_batch,
        warehouse,
        progress,
        every,
        name,
    )


def get_quarantine_spec(name: str) -> TableSpec:
    """Return the spec of the table where a typed stream quarantines its malformed records."""
    return dataclasses.replace(
        REJECTED_RECORDS, name=f"{REJECTED_RECORDS.name}_{name.replace('-', '_')}"
    )


def register_current_views(warehouse: Warehouse) -> None:
    """Register each of :data:`CURRENT_VIEWS` as a temp view."""
    for name, read_view in CURRENT_VIEWS.items():
        read_view(warehouse).createOrReplaceTempView(name)


def _uses_task_file_discovery(landing: Landing, progress: Folder) -> bool:
    """Return whether tasks discover the song files instead of Spark's file source. A resumed stream keeps its mode."""
    if progress.holds(f"hidden-{SONG_SOURCE.name}"):
        return False
    return progress.holds(_COLLECTED_SONGS) or supports_distributed_listing(
        Folder(landing.spark, landing.song_folder)
    )


def _read_raw_stream(
    landing: Landing,
    source_folders: Mapping[str, str],
    relay_folders: Mapping[str, Folder],
) -> DataFrame:
    """Union the raw records of all source and relay folders into one stream, tagged with a ``source`` column."""

    def read_source(source: str) -> DataFrame:
        reader = landing.spark.readStream.schema(RECORD_SCHEMA).option(
            "maxBytesPerTrigger", landing.batch_bytes
        )
        records_df = reader.parquet(relay_folders[source].uri, recursiveFileLookup=True)
        if source in source_folders:
            records_df = stream_records(
                landing.spark, source_folders[source], landing.batch_bytes
            ).union(records_df)
        return records_df.selectExpr("*", f"'{source}' AS source")

    return union_all(map(read_source, relay_folders))


def _parse_and_quarantine(
    name: str,
    warehouse: Warehouse,
    records_df: DataFrame,
    epoch: Epoch,
    options: LoadOptions,
) -> list[DataFrame]:
    """Parse a micro-batch once, quarantine its malformed records, and return the valid rows of each source."""
    sources = [options.log_source, SONG_SOURCE][: 1 + STREAMS[name].reads_songs]
    parsed_dfs = map_concurrently(
        warehouse.spark,
        lambda source: materialize(
            parse_records(loads.filter_by_source(source, records_df), source)
        ),
        sources,
    )
    malformed_df = union_all(
        df.filter("reason IS NOT NULL").select(*REJECTED_RECORDS.columns)
        for df in parsed_dfs
    )
    if options.strict:
        require_no_violations(malformed_df, "a record cannot be read")
    quarantine_table = warehouse.table(get_quarantine_spec(name))
    epoch.commit_once(quarantine_table, lambda: quarantine_table.draft(malformed_df))
    return [
        df.filter("reason IS NULL").select(*source.table.columns)
        for source, df in zip(sources, parsed_dfs)
    ]
