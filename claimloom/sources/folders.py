"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create a folder, raising `FileExistsError` if the path already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of files and folders named `_*` or `.*`, which Spark's readers ignore."""
    root = to_absolute_path(spark, folder).rstrip("/")
    pattern, hidden_paths = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.rstrip("/")), []
    while _glob_status(spark, f"{pattern}/*"):
        hidden_paths += [
            entry.getPath().toUri().getPath()[len(root) + 1 :]
            for entry in _glob_status(spark, f"{pattern}/[_.]*")
        ]
        pattern += "/*"
    return hidden_paths


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path within its file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves to the same location on every node."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def uri_to_path(uri: Column) -> Column:
    """Extract the decoded absolute path from a Spark file URI."""
    encoded_path = F.regexp_replace(uri, r"\A[^/]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a small file atomically. Return False if the path already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    ):
        return True
    if not file_system.exists(hadoop_path):
        raise OSError(f"Could not create {path}.")
    return False


class TemporaryFolder:
    """A temporary folder unique to this run, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        create(spark, self.path)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def _glob_status(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
