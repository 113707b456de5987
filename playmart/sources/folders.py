"""Manage folders and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or folder in a listing. ``name`` is its path relative to the listed folder."""

    name: str
    is_folder: bool
    size_bytes: int


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` matches literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", name)


def arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to the form that Arrow file systems accept."""
    return uri.removeprefix("file:").replace("s3a://", "s3://", 1)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(location).toString().rstrip("/")

    def create(self) -> Folder:
        """Create the folder; fail if it already exists."""
        if self.holds("") or not self._files.mkdirs(self._locate("")):
            raise FileExistsError(self.uri)
        return self

    def ensure(self) -> Folder:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._locate(""))
        return self

    def path(self, name: str) -> str:
        """Return the full URI of a path relative to this folder."""
        return f"{self.uri}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def subfolders(self, name: str = "") -> list[str]:
        """List the names of the immediate subfolders of this folder, or of its subfolder ``name``."""
        statuses = (
            self._files.listStatus(self._locate(name)) if self.holds(name) else []
        )
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def matches(self, pattern: str) -> Iterator[Entry]:
        """Yield the entries under this folder that match a glob pattern. Globbing runs in the JVM."""
        for status in self._glob(pattern):
            yield Entry(
                status.getPath().toString().removeprefix(f"{self.uri}/"),
                status.isDirectory(),
                status.getLen(),
            )

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry under this folder matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._locate(name))) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically; fail if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        with closing(self._files.create(self._locate(temp_name), False)) as stream:
            stream.write(text.encode())
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Commit a completed file or folder by renaming it to ``name``; fail if the target already exists."""
        if self.holds(name) or not self._files.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(self.path(name))

    def _glob(self, pattern: str):
        return (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


class ManagedFolder(Folder):
    """A uniquely named folder that this object creates under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self, name: str = "") -> None:
        """Recursively delete this folder, or its subfolder ``name``."""
        self._files.delete(self._locate(name), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._locate(""))
