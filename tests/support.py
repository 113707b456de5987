"""Test data builders and assertion helpers. All listeners and songs are synthetic."""

from __future__ import annotations

import importlib
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import JOBS
from playmart.model import STAGING_TABLES, STAR_TABLES, TableSpec
from playmart.sources.dataset import LOG_LINES, SONG_FILES
from playmart.sources.json_records import LOG_SOURCE
from playmart.sources.tables import Table

DATASET_TABLES = {
    **{spec.name: spec.types for spec in (LOG_LINES, SONG_FILES)},
    **{spec.name: {**spec.types, "batch_no": "int"} for spec in STAGING_TABLES},
    **{f"dw_{spec.name}": spec.types for spec in STAR_TABLES},
}

ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}

# 2020-11-09 00:00 UTC, a Monday.
MONDAY_MS = 1_604_880_000_000


def at(epoch_ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)


def make_event(**changes) -> dict:
    """Build a staging play event that matches the default song from :func:`make_song_record`."""
    return {
        "page": "NextSong",
        "ts": MONDAY_MS,
        "userid": 1,
        "sessionid": 10,
        "firstname": "Ada",
        "lastname": "Reed",
        "gender": "X",
        "level": "free",
        "location": "Town, Region",
        "useragent": "app",
        "song": "Tune",
        "artist": "Band",
        "length": 200.5,
        "batch_no": 1,
        **changes,
    }


def make_song_record(**changes) -> dict:
    return {
        "song_id": "S1",
        "artist_id": "A1",
        "title": "Tune",
        "artist_name": "Band",
        "duration": 200.5,
        "year": 2001,
        "batch_no": 1,
        **changes,
    }


def make_songplay(**changes) -> dict:
    return {
        "songplay_id": 1,
        "start_time": at(MONDAY_MS),
        "user_id": 1,
        "level": "free",
        "song_id": "S1",
        "artist_id": "A1",
        "session_id": 10,
        "location": "Town, Region",
        "user_agent": "app",
        **changes,
    }


def make_log_line(**changes) -> str:
    """Serialize an event from :func:`make_event` as a raw JSON log line."""
    return json.dumps(
        {
            LOG_SOURCE.keys.get(column, column): value
            for column, value in make_event(**changes).items()
        }
    )


def write_files(folder: Path, files: Mapping[str, str]) -> None:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)


def create_arrow_table(types: Mapping[str, str], rows: Iterable[dict]) -> pyarrow.Table:
    schema = pyarrow.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in types.items()]
    )
    return pyarrow.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(spec.types, rows), spec.ddl)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    spec = TableSpec("", dict(column.split() for column in ddl.split(",")))
    return create_df(spark, spec, (dict(zip(spec.columns, row)) for row in rows))


def records(
    spark: SparkSession, lines: Iterable[str], path: str = "a.json"
) -> DataFrame:
    rows = ((path, line_no, line) for line_no, line in enumerate(lines, start=1))
    return table(spark, "path string, line_no bigint, record string", rows)


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset to ``folder`` and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, types in DATASET_TABLES.items():
        pyarrow.parquet.write_table(
            create_arrow_table(types, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def statement_for(name: str) -> str | None:
    sql_module = importlib.import_module(JOBS[name].__module__.replace(".jobs", ".sql"))
    return getattr(sql_module, name.upper(), None)


def run_sql(folder: str | Path, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.execute(query).fetchall()


def assert_matches_sql(result_df: DataFrame, folder: str | Path, query: str) -> None:
    """Assert that schema and rows match the DuckDB result. Doubles use a tolerance, as summation order may differ."""
    sql_schema = run_sql(folder, f"DESCRIBE {query}")
    assert result_df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    actual = to_multiset(result_df)
    expected = Counter(run_sql(folder, query))
    extra = _sort_rows(actual - expected)
    missing = _sort_rows(expected - actual)
    assert extra == [
        tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row)
        for row in missing
    ]


def _sort_rows(rows: Counter) -> list[tuple]:
    return sorted(
        rows.elements(),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the Parquet scan's output row count. The query must have a single scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle records written across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_with_commit_failures(job: Callable[[], object]) -> set[str]:
    """Retry ``job`` until it succeeds, failing the first commit to each table. Return the names of those tables."""
    failed_tables = set()
    original_publish = Table.publish

    def fail_first_commit(table, commit):
        if table.spec.name not in failed_tables:
            failed_tables.add(table.spec.name)
            raise RuntimeError("planned stop")
        original_publish(table, commit)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", fail_first_commit)
        while True:
            try:
                job()
                return failed_tables
            except Exception as error:
                if "planned stop" not in str(error):
                    raise
