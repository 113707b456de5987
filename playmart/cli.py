"""Command-line interface: ``python -m playmart <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import JOBS
from playmart.model import (
    ARTISTS,
    DIMENSIONS,
    PLAY_PAGE,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    UNMATCHED,
)
from playmart.operators.constraints import ConstraintError
from playmart.plans import erasure, export, load, maintenance, summaries
from playmart.quality.comparison import compare_star_schemas
from playmart.quality.keys import dangling_keys, duplicate_keys
from playmart.runtime import materialize_with_metric
from playmart.session import build_session
from playmart.sources.dataset import Dataset
from playmart.sources.json_records import (
    BATCH_BYTES,
    LOG_SOURCE,
    log_source_from_jsonpaths,
)
from playmart.sources.tables import ConcurrentWriteError
from playmart.sources.warehouse import Warehouse
from playmart.streaming import live
from playmart.streaming.epochs import ProgressMismatch

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

LOAD_FLAGS = {
    "--strict": "fail on any record that breaks a declared constraint, instead of quarantining or loading it",
    "--all-pages": "load events of every page as plays",
    "--time-from-log": "fill the time table from the log instead of the fact",
    "--all-versions": "store every distinct version of a new song or artist",
    "--null-ids": f"store null instead of '{UNMATCHED}' for plays that match no song",
}

REPAIRS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "repeated-plays": lambda warehouse: maintenance.remove_repeats(
        warehouse.table(SONGPLAYS)
    ),
    "repeated-songs": lambda warehouse: maintenance.remove_repeats(
        warehouse.table(SONGS)
    ),
    "repeated-artists": lambda warehouse: maintenance.remove_repeats(
        warehouse.table(ARTISTS)
    ),
    "calendar": lambda warehouse: maintenance.repair_calendar(warehouse.table(TIME)),
    "song-ids": lambda warehouse: maintenance.backfill_song_ids(
        warehouse.table(SONGPLAYS),
        warehouse.read(STAGING_LOGS),
        warehouse.read(STAGING_SONGS),
    ),
}


def create(args: argparse.Namespace) -> None:
    """Create the declared tables that don't exist."""
    _warehouse(args).create()


def reset(args: argparse.Namespace) -> None:
    """Drop all tables, clear load and streaming state, and recreate the declared tables empty."""
    _warehouse(args).reset()


def import_tables(args: argparse.Namespace) -> None:
    """Populate empty star-schema tables from a dataset, such as another warehouse's Parquet export."""
    warehouse = _warehouse(args)
    warehouse.create()
    Dataset(warehouse.spark, args.dataset).copy_into(warehouse, STAR_TABLES)


def load_delivery(args: argparse.Namespace) -> None:
    """Incrementally load directories of JSON logs and song documents."""
    warehouse = _warehouse(args)
    snapshot_before = warehouse.snapshot(STAR_TABLES)
    written = load.load_folders(
        warehouse, args.logs, args.songs, _build_load_options(warehouse.spark, args)
    )
    _show(
        summaries.summarise_load(
            snapshot_before, warehouse.snapshot(STAR_TABLES), written[SONGPLAYS.name]
        )
    )


def stream(args: argparse.Namespace) -> None:
    """Stream JSON files from a landing directory into tables, resuming from the checkpoint (progress) directory."""
    warehouse = _warehouse(args)
    landing_zone = live.Landing(
        warehouse.spark, args.logs, args.songs, args.batch_bytes
    )
    options = _build_load_options(warehouse.spark, args)
    live.follow(
        args.name, landing_zone, warehouse, args.progress, args.every, options
    ).awaitTermination()


def check(args: argparse.Namespace) -> int:
    """Report duplicate keys and orphaned foreign keys in the star schema; exit with status 1 if any are found."""
    tables = _warehouse(args).snapshot(STAR_TABLES)
    total_violations = 0
    for check_fn in (duplicate_keys, dangling_keys):
        violations_df, count = materialize_with_metric(check_fn(tables), "count(*)")
        print(f"{check_fn.__name__}: {count} findings")
        if count or args.output:
            _write_or_show(
                violations_df, args.output and f"{args.output}/{check_fn.__name__}"
            )
        total_violations += count
    return 1 if total_violations else 0


def compare(args: argparse.Namespace) -> None:
    """Compare the star-schema tables of two warehouses or datasets and write the diffs to an output directory."""
    spark = _create_spark_session(args)
    snapshots = (
        Dataset(spark, path).snapshot(STAR_TABLES)
        for path in (args.stored, args.rebuilt)
    )
    _show(compare_star_schemas(*snapshots, Warehouse(spark, args.output)))


def erase(args: argparse.Namespace) -> None:
    """Delete listeners inactive since a cutoff and print the stale directories that must be removed manually."""
    warehouse = _warehouse(args)
    report_df = erasure.erase_inactive_listeners(warehouse, args.cutoff)
    logger.info("erased %d listeners", report_df.filter("erased").count())
    for path in warehouse.unused_folders(kept_versions=1):
        print(path)


def repair(args: argparse.Namespace) -> None:
    """Deduplicate keys, repair the time dimension, or backfill unmatched plays from the staging tables."""
    REPAIRS[args.fault](_warehouse(args))


def compact(args: argparse.Namespace) -> None:
    """Compact the small files left by appends, rewriting the star-schema tables by day and in key order."""
    for table in map(_warehouse(args).table, STAR_TABLES):
        maintenance.compact(table)


def list_unused(args: argparse.Namespace) -> None:
    """Print the data directories not referenced by any recent table version. Nothing is deleted."""
    for path in _warehouse(args).unused_folders(args.keep):
        print(path)


def export_plays(args: argparse.Namespace) -> None:
    """Join the fact table to all its dimensions, write the result as wide_plays, and print its path."""
    warehouse = _warehouse(args)
    export.export_by_month(
        warehouse,
        export.denormalize_plays(
            warehouse.read(SONGPLAYS), *map(warehouse.read, DIMENSIONS)
        ),
    )
    print(*map(warehouse.root.path, warehouse.table(export.WIDE_PLAYS).head.folders))


def query(args: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    warehouse = _warehouse(args)
    warehouse.register_views()
    live.register_current_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def run(args: argparse.Namespace) -> None:
    """Run a named job on a dataset directory or warehouse without modifying the input."""
    job = JOBS[args.job]
    options = {"cutoff": args.cutoff} if args.cutoff else {}
    if options and "cutoff" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} takes no cutoff")
    _write_or_show(
        job(_create_spark_session(args), args.dataset, **options), args.output
    )


def list_jobs(args: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, job in JOBS.items():
        print(f"{name:<29}{inspect.getdoc(job)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (ConstraintError, ConcurrentWriteError, ProgressMismatch) as exc:
        logger.error("%s", exc)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("create", create, "warehouse")
    add_command("reset", reset, "warehouse")
    add_command("import", import_tables, "warehouse", "dataset")

    load_parser = add_command("load", load_delivery, "warehouse", "logs", "songs")
    load_parser.add_argument(
        "--whole-song-files",
        action="store_true",
        help="read each song file as one document",
    )

    stream_parser = add_command("stream", stream, "warehouse", "logs", "progress")
    stream_parser.add_argument("name", choices=live.STREAMS)
    stream_parser.add_argument(
        "--songs",
        help="the folder where song documents land, for warehouse and late-matches",
    )
    stream_parser.add_argument(
        "--every",
        help='keep running, with a micro-batch at an interval such as "5 minutes"',
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much a micro-batch reads at most",
    )
    stream_parser.set_defaults(whole_song_files=False)
    for subparser in (load_parser, stream_parser):
        subparser.add_argument(
            "--json-paths",
            help='a file {"jsonpaths": [...]} with a path for each staged log column',
        )
        for flag, help_text in LOAD_FLAGS.items():
            subparser.add_argument(flag, action="store_true", help=help_text)

    add_command("check", check, "warehouse").add_argument(
        "--output", help="a new folder for all findings as Parquet"
    )
    add_command("compare", compare, "stored", "rebuilt", "output")
    add_command("erase", erase, "warehouse").add_argument(
        "cutoff", type=datetime.fromisoformat, help="a date or time in UTC"
    )
    add_command("repair", repair, "warehouse").add_argument("fault", choices=REPAIRS)
    add_command("compact", compact, "warehouse")
    unused_parser = add_command("unused", list_unused, "warehouse")
    unused_parser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of each table count as recent",
    )
    add_command("export", export_plays, "warehouse")

    sql_parser = add_command("sql", query, "warehouse", "statement")
    run_parser = add_command("run", run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("dataset")
    run_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="for a model or an erasure, in UTC",
    )
    for subparser in (sql_parser, run_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of showing its start",
        )
    add_command("jobs", list_jobs)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_spark_session(args), args.warehouse)


def _build_load_options(
    spark: SparkSession, args: argparse.Namespace
) -> load.LoadOptions:
    return load.LoadOptions(
        page=None if args.all_pages else PLAY_PAGE,
        time_from_log=args.time_from_log,
        all_versions=args.all_versions,
        unmatched=None if args.null_ids else UNMATCHED,
        strict=args.strict,
        whole_song_files=args.whole_song_files,
        log_source=(
            log_source_from_jsonpaths(spark, args.json_paths)
            if args.json_paths
            else LOG_SOURCE
        ),
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
