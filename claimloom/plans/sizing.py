"""Utilities for estimating the input size of a plan and choosing its task count."""

import math

from pyspark.sql import DataFrame, SparkSession

# Hash tables and sort buffers each use tens of megabytes for this many narrow rows.
ROWS_PER_TASK = 200_000

# Below this input size, task startup and file commit overhead exceeds the processing time.
_MIN_TASK_BYTES = 2**19


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of all sources of `rows`. Unknown sizes are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total input is within Spark's broadcast threshold, so key skew cannot overload a task."""
    return (
        input_bytes(rows)
        <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate qualifies `rows` for an automatic broadcast join, avoiding a shuffle."""
    estimated_bytes = _estimate_size_bytes(rows._jdf.queryExecution().optimizedPlan())
    return (
        estimated_bytes <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )


def estimate_task_count(*tables: DataFrame, fan_out: int = 1) -> int | None:
    """Return the task count needed for at most `ROWS_PER_TASK` rows per task, or None if one task is enough.

    `fan_out` is the expected number of output rows per input row. This triggers a count unless the files are
    tiny, so the inputs should be stored tables. The result is rounded up to a multiple of the core count.
    """
    if sum(map(input_bytes, tables)) <= ROWS_PER_TASK:
        return None
    num_tasks = fan_out * sum(table.count() for table in tables) / ROWS_PER_TASK
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return num_cores * math.ceil(num_tasks / num_cores) if num_tasks > 1 else None


def coalesce_by_size(rows: DataFrame) -> DataFrame:
    """Coalesce to a partition count based on input size, targeting at least one partition per core.

    Intended for iterative jobs whose tables shrink quickly: without adaptive partition coalescing, each small
    shuffle partition would cost a task and a file in every iteration. Large inputs are returned unchanged.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes(rows) / _MIN_TASK_BYTES),
    )
    return (
        rows.coalesce(num_partitions)
        if num_partitions < get_shuffle_partitions(spark)
        else rows
    )


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
