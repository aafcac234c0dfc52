"""Identify new rows in a stream whose rows may be redelivered, arrive late, or arrive after a job has changed them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.plans.lineage import materialize_measured
from claimloom.sources.store import Store
from claimloom.sources.tables import source_file_path


def get_latest_versions(
    stream: DataFrame, key_column: str, version_column: str
) -> DataFrame:
    """Emit the latest row seen for each key, only in the micro-batch in which it first arrives.

    A null `version_column` sorts as the oldest, and the other columns break ties. The stream must run in update
    mode. Micro-batches are identified by their trigger time, which Spark preserves on replay.
    """
    arrival_micros = F.unix_micros(F.current_timestamp())
    other_columns = [
        column
        for column in stream.columns
        if column not in (key_column, version_column)
    ]
    return (
        stream.withColumn("_earliness", -arrival_micros)
        .groupBy(key_column)
        .agg(
            F.max(F.struct(version_column, *other_columns, "_earliness")).alias(
                "_latest"
            ),
            F.min("_earliness").alias("_now"),
        )
        .filter(F.col("_latest._earliness") == F.col("_now"))
        .select(key_column, "_latest.*")
        .select(stream.columns)
    )


def with_new_part_signals(
    store: Store, table: str, input_stream: DataFrame
) -> DataFrame:
    """Union a table's input stream with a signal row for each part that a job adds. See `still_current`."""
    part_signals = store.stream_additions(table).toDF("_added")
    return input_stream.withColumn("_file", source_file_path()).unionByName(
        part_signals, allowMissingColumns=True
    )


def still_current(store: Store, table: str, batch: DataFrame) -> DataFrame | None:
    """Resolve a micro-batch of `with_new_part_signals` to the rows that no job has since replaced.

    Replaced rows arrive with the part that replaced them. Return None if the batch has no input files or new parts.
    """
    batch, metrics = materialize_measured(
        batch, "arrivals", files=F.collect_set("_file"), added=F.collect_set("_added")
    )
    if not metrics["files"] and not metrics["added"]:
        return None
    input_files, added_parts = (
        store.remains_of(table, metrics[metric]) for metric in ("files", "added")
    )
    current_rows = batch.filter(F.col("_file").isin(input_files)).drop(
        "_file", "_added"
    )
    return (
        current_rows.unionByName(store.snapshot(table, added_parts).rows)
        if added_parts
        else current_rows
    )
