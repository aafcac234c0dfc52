"""Materialize intermediate tables in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimloom.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder accessible to all executors. It is removed when the application ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), f"claimloom-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.path


def create_application_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that persists until the application ends, even inside a `scratch_scope`."""
    return TemporaryFolder(spark, _get_scratch_root(spark), f"claimloom-{label}").path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created in the block. Long-running streams require this cleanup."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating the lineage.

    Unlike a cache, the written table survives executor loss, and Spark has accurate size statistics
    when planning downstream joins.
    """
    path = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, label: str, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return materialize(observed_df, label), observation.get


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()
