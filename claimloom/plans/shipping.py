"""Ship the package source to executors so that it does not need to be installed on them."""

import io
import uuid
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from claimloom.plans.lineage import create_application_folder
from claimloom.sources import folders

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute the package so that tasks can import it. This is done once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, files("claimloom"), "claimloom")
        path = f"{create_application_folder(spark, 'code')}/claimloom-{uuid.uuid4().hex}.zip"
        folders.create_file_atomically(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
