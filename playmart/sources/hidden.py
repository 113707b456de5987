"""Read hidden source files, which Spark skips because a path component starts with ``_`` or ``.``.

Most are marker files, checksums or incomplete writes. The rest are treated as regular data files.
"""

from __future__ import annotations

import fnmatch
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator, Sequence

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from playmart.sources.folders import Entry, Folder, arrow_uri, escape_glob

# Metadata and temporary files left by Hadoop, Spark, Hive and some file managers.
IGNORED_FILE_PATTERNS = """
    _SUCCESS _metadata _common_metadata _spark_metadata _started_* _committed_* *_$folder$ .DS_Store *.crc
    _temporary .spark-staging-* .hive-staging* *.pending *.inprogress *.tmp *._COPYING_
""".split()
RECORD_SCHEMA = "path string, line_no bigint, record string"

_BATCH_BYTES = 2**24


def list_hidden_files(folder: Folder, prefix: str = "") -> list[Entry]:
    """List the non-empty hidden data files under ``folder`` whose relative path starts with ``prefix``."""
    pattern = f"{escape_glob(prefix)}*"
    entries = list(folder.matches(pattern if prefix else "[_.]*"))
    while folder.has_match(f"{pattern}/*"):
        entries += [
            entry
            for entry in folder.matches(f"{pattern}/[_.]*")
            if not is_hidden(entry.name.rpartition("/")[0])
        ]
        pattern += "/*"
    return list(
        _iter_data_files(folder, [entry for entry in entries if is_hidden(entry.name)])
    )


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers treat any component of the path as hidden."""
    return any(
        part.startswith(".") or (part.startswith("_") and "=" not in part)
        for part in path.split("/")
    )


def read_hidden_files(
    spark: SparkSession, uris: Sequence[str], whole_files: bool = False
) -> DataFrame:
    """Read the given files as (path, line_no, record) rows. Each file is streamed by a single task."""
    locations = pyarrow.table({"path": uris, "location": list(map(arrow_uri, uris))})

    # Nested so that it is pickled by value and executors don't need the package installed.
    def read_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for file in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            fs, path = pyarrow.fs.FileSystem.from_uri(file["location"])
            with io.BufferedReader(fs.open_input_stream(path)) as stream:
                while stream.peek():
                    lines = (
                        [stream.read()]
                        if whole_files
                        else stream.readlines(_BATCH_BYTES)
                    )
                    records = [
                        line if whole_files else line.removesuffix(b"\n")
                        for line in lines
                    ]
                    yield pyarrow.record_batch(
                        {"path": [file["path"]] * len(records), "record": records}
                    )

    files_df = spark.createDataFrame(locations).repartition(
        min(len(uris), spark.sparkContext.defaultParallelism)
    )
    records_df = files_df.mapInArrow(read_files, "path string, record binary")
    return records_df.selectExpr(
        "path", "CAST(NULL AS bigint) AS line_no", "string(record) AS record"
    )


def copy_hidden_records(spark: SparkSession, folder: str, relay: Folder) -> None:
    """Copy each hidden file's records exactly once to a Parquet partition in ``relay``, so a stream can read them."""
    source = Folder(spark, folder)
    uri_by_partition = {
        f"file={hashlib.sha256(uri.encode()).hexdigest()}": uri
        for uri in list_hidden_uris(source)
    }
    if new_partitions := sorted(uri_by_partition.keys() - set(relay.subfolders())):
        temp_dir = f".{uuid.uuid4().hex}.pending"
        df = read_hidden_files(
            spark, [uri_by_partition[name] for name in new_partitions]
        ).selectExpr("*", "sha2(path, 256) AS file")
        df.write.partitionBy("file").parquet(relay.path(temp_dir))
        for name in relay.subfolders(temp_dir):
            relay.publish(f"{temp_dir}/{name}", name)


def list_hidden_uris(folder: Folder) -> list[str]:
    """Return the full URIs of the files found by :func:`list_hidden_files`."""
    return [folder.path(file.name) for file in list_hidden_files(folder)]


def _iter_data_files(folder: Folder, entries: Sequence[Entry]) -> Iterator[Entry]:
    for entry in entries:
        if any(
            fnmatch.fnmatchcase(entry.name.rpartition("/")[2], pattern)
            for pattern in IGNORED_FILE_PATTERNS
        ):
            continue
        if entry.is_folder:
            yield from _iter_data_files(
                folder, list(folder.matches(f"{escape_glob(entry.name)}/*"))
            )
        elif entry.size_bytes:
            yield entry
