"""Direct file I/O from Spark tasks, on any file system that Arrow can open by URI."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from claimloom.sources import folders


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for task output and return its URI. Raise `FileExistsError` if the path already exists."""
    folders.create(spark, path)
    return folders.uri(spark, path)


def get_part_file_name(extension: str) -> str:
    """Return the part file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}.{extension}"


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically under the URI `folder`.

    A failed task leaves a temporary file that readers ignore, and its retry publishes to the same final name.
    """
    file_system, root = _resolve_uri(folder)
    parent = posixpath.dirname(f"{root}/{name}")
    file_system.create_dir(parent)
    temp_path = f"{parent}/_{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{root}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@lru_cache
def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=punctuation)
    )
