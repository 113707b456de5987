"""List source files and restore them from archived (path, line_no, record) rows."""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.sources.folders import Folder, arrow_uri, escape_glob
from playmart.sources.hidden import list_hidden_files, is_hidden

# The scheme and host at the start of a Hadoop URI.
_URI_ORIGIN = r"^[^:/]+:(//[^/]*)?"
_BLOCK_LINES = 256
_LISTING_SCHEMA = pyarrow.schema({"path": pyarrow.string(), "length": pyarrow.int64()})


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return the path, folder and size of each file whose path relative to ``root`` starts with ``prefix``.

    Only file metadata under the prefix is read. As in a load, marker files, checksums, incomplete writes
    and empty files are skipped.
    """
    folder = Folder(spark, root)
    hidden = [
        {"path": file.name, "length": file.size_bytes}
        for file in list_hidden_files(folder, prefix)
    ]
    files_df = spark.createDataFrame(pyarrow.Table.from_pylist(hidden, _LISTING_SCHEMA))
    if visible := [
        entry.name
        for entry in folder.matches(f"{escape_glob(prefix)}*")
        if not is_hidden(entry.name)
    ]:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        rel_path_start = (
            F.length(F.regexp_replace(F.lit(f"{folder.uri}/"), _URI_ORIGIN, "")) + 1
        )
        rel_path = F.substr(F.regexp_replace("path", _URI_ORIGIN, ""), rel_path_start)
        files_df = files_df.union(
            reader.load([escape_glob(folder.path(name)) for name in visible]).select(
                rel_path, "length"
            )
        )
    return files_df.selectExpr(
        "path",
        "regexp_extract(path, '(?s)^(.*)/', 1) AS folder",
        "length AS size_bytes",
    )


def write_json_lines(records_df: DataFrame, folder: str) -> str:
    """Append records to ``folder`` as JSON Lines files, partitioned two levels deep, and return the folder.

    Loads don't depend on which file holds a record, so each task writes its partition without a shuffle:
    large source files are split and small documents are combined.
    """
    lines_df = records_df.selectExpr(
        "pmod(hash(path), 2) AS shelf", "pmod(xxhash64(path), 2) AS box", "record"
    )
    lines_df.write.mode("append").partitionBy("shelf", "box").text(folder)
    return folder


def restore_files(records_df: DataFrame, root: str) -> None:
    """Restore each archived file to its original path under ``root``, which must not exist yet."""
    add_files(records_df, Folder(records_df.sparkSession, root).create())


def add_files(records_df: DataFrame, root: Folder) -> None:
    """Write archived files to their original paths under a dedicated folder that doesn't contain them yet.

    Each file has a single writer, so Spark first sorts and concatenates the lines into small blocks in
    parallel, and the writer only streams the blocks out. No file has to fit in memory. Files are renamed
    into place once complete, which makes task retries idempotent.
    """
    uri = arrow_uri(root.uri)

    # Nested so that it is pickled by value and executors don't need the package installed.
    def write_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        blocks = (
            block
            for batch in batches
            for block in zip(batch["path"].to_pylist(), batch["text"], strict=True)
        )
        for path, file_blocks in itertools.groupby(blocks, key=lambda block: block[0]):
            target_path = posixpath.normpath(f"{base_path}/{path}")
            if not target_path.startswith(f"{base_path}/"):
                raise ValueError(f"archived path leaves the folder: {path!r}")
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.pending"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, text in file_blocks:
                    stream.write(text.as_buffer())
            fs.move(temp_path, target_path)
            yield pyarrow.record_batch({"path": [path]})

    sorted_lines = "sort_array(collect_list(struct(line_no, record))).record"
    by_block = records_df.groupBy(
        "path", F.expr(f"line_no div {_BLOCK_LINES} AS block")
    )
    blocks_df = by_block.agg(
        F.expr(rf"binary(array_join({sorted_lines}, '\n') || '\n') AS text")
    )
    written_df = (
        blocks_df.repartition("path")
        .sortWithinPartitions("path", "block")
        .mapInArrow(write_files, "path string")
    )
    written_df.write.format("noop").mode("append").save()
