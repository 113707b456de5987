"""Incrementally ingest large numbers of small files, such as a catalogue with one file per song.

Spark's file stream source keeps every file's name and status on the driver. Here executors list the folders
and read new files, a manifest tracks the ingested names, and the stream reads a few compacted Parquet files::

    <relay>/delivery-00000007/part-*.parquet           (path, line_no, record)
    <relay>/delivery-00000007/_files/part-*.parquet    (name)

One rename commits both records and manifest, so each file is ingested exactly once across restarts.
"""

from __future__ import annotations

import codecs
import io
import itertools
import re
import uuid
from collections.abc import Iterator

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.joins import union_all
from playmart.runtime import dropping_intermediates, materialize_with_metric
from playmart.sources.folders import Folder, arrow_uri, escape_glob
from playmart.sources.hidden import IGNORED_FILE_PATTERNS, is_hidden
from playmart.sources.json_records import RECORD_COLUMNS

# Target input size per task. Larger files go to Spark's native reader, which splits them.
TASK_BYTES = 64 * 2**20

_BATCH_BYTES = 2**24
_BATCH_ENTRIES = 10_000
_ENTRIES = pyarrow.schema(
    {
        "name": pyarrow.string(),
        "is_folder": pyarrow.bool_(),
        "size_bytes": pyarrow.int64(),
    }
)
# These patterns match paths relative to the source folder, which always start with a slash.
_HIDDEN = r"/(\.|_[^/=]*(/|\z))"
_HOUSEKEEPING = r"/({})\z".format(
    "|".join(
        re.escape(pattern).replace(r"\*", "[^/]*") for pattern in IGNORED_FILE_PATTERNS
    )
)
_HADOOP_CODECS = r"\.(deflate|lz4|snappy)\z"


def supports_distributed_listing(folder: Folder) -> bool:
    """Return whether the folder exists on a file system that Arrow can access."""
    try:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(arrow_uri(folder.uri))
        return fs.get_file_info(base_path).type == pyarrow.fs.FileType.Directory
    except (OSError, pyarrow.ArrowException):
        return False


@dropping_intermediates()
def relay_new_files(spark: SparkSession, source: Folder, relay: Folder) -> None:
    """Copy the records of all new files under ``source``, including hidden files, into ``relay``."""
    batch_dirs = [name for name in relay.subfolders() if not is_hidden(name)]
    files_df = _list_data_files(spark, source)
    if batch_dirs:
        ingested_df = spark.read.schema("name string").parquet(
            *(relay.path(f"{name}/_files") for name in batch_dirs)
        )
        # Force a sort-merge join: file names compress so well that Spark would broadcast millions of them.
        files_df = files_df.join(ingested_df.hint("merge"), "name", "left_anti")
    new_files_df, total_bytes = materialize_with_metric(files_df, "sum(size_bytes)")
    if total_bytes:
        temp_dir = f".{uuid.uuid4().hex}.pending"
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
        )
        _read_file_records(new_files_df, source, num_partitions).write.parquet(
            relay.path(temp_dir)
        )
        new_files_df.select("name").write.parquet(relay.path(f"{temp_dir}/_files"))
        relay.publish(temp_dir, f"delivery-{len(batch_dirs):08d}")


def _list_data_files(spark: SparkSession, source: Folder) -> DataFrame:
    """Return (name, size_bytes) for each non-empty data file, listing folders breadth-first on the executors."""
    uri = arrow_uri(source.uri)

    # Nested so that it is pickled by value and executors don't need the package installed.
    def list_folders(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for folder in itertools.chain.from_iterable(
            batch["name"].to_pylist() for batch in batches
        ):
            file_infos = fs.get_file_info(
                pyarrow.fs.FileSelector(base_path + folder, allow_not_found=True)
            )
            for entries in itertools.batched(file_infos, _BATCH_ENTRIES):
                names = [f"{folder}/{entry.base_name}" for entry in entries]
                folder_flags = [
                    entry.type == pyarrow.fs.FileType.Directory for entry in entries
                ]
                yield pyarrow.record_batch(
                    [names, folder_flags, [entry.size for entry in entries]],
                    schema=_ENTRIES,
                )

    name = F.col("name")
    is_ignored = (name.rlike(_HIDDEN) & name.rlike(_HOUSEKEEPING)) | name.endswith(
        "._COPYING_"
    )
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS name")
    file_dfs = []
    while True:
        listing_df = folders_df.mapInArrow(
            list_folders, "name string, is_folder boolean, size_bytes bigint"
        )
        entries_df, num_subfolders = materialize_with_metric(
            listing_df.filter(~is_ignored), "count_if(is_folder)"
        )
        file_dfs.append(
            entries_df.filter("NOT is_folder AND size_bytes > 0").drop("is_folder")
        )
        if not num_subfolders:
            return union_all(file_dfs)
        num_partitions = min(num_subfolders, spark.sparkContext.defaultParallelism)
        folders_df = (
            entries_df.filter("is_folder").select("name").repartition(num_partitions)
        )


def _read_file_records(
    files_df: DataFrame, source: Folder, num_partitions: int
) -> DataFrame:
    """Read each line as (path, line_no, record). Only file names for the native reader are collected to the driver."""
    uri = arrow_uri(source.uri)

    def read_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for rel_path in itertools.chain.from_iterable(
            batch["name"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(
                fs.open_input_stream(base_path + rel_path)
            ) as stream:
                if stream.peek().startswith(codecs.BOM_UTF8):
                    stream.read(len(codecs.BOM_UTF8))
                for line in stream:
                    rows.append({"name": rel_path, "record": line.removesuffix(b"\n")})
                    buffered_bytes += len(rel_path) + len(line)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pyarrow.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pyarrow.RecordBatch.from_pylist(rows)

    name = F.col("name")
    use_native_reader = (
        (F.col("size_bytes") > TASK_BYTES) | name.rlike(_HADOOP_CODECS)
    ) & ~name.rlike(_HIDDEN)
    lines_df = (
        files_df.filter(~use_native_reader)
        .repartition(num_partitions, "name")
        .mapInArrow(read_files, "name string, record binary")
    )
    with_path_df = lines_df.withColumn("path", F.concat(F.lit(source.uri), name))
    records_df = with_path_df.selectExpr(
        "path", "CAST(NULL AS bigint) AS line_no", "string(record) AS record"
    )
    if paths := [
        escape_glob(source.uri + file.name)
        for file in files_df.filter(use_native_reader).collect()
    ]:
        return records_df.union(
            files_df.sparkSession.read.text(paths, lineSep="\n").selectExpr(
                *RECORD_COLUMNS
            )
        )
    return records_df
