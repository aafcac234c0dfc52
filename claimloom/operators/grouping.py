"""Aggregation on high-cardinality keys, with per-task memory that does not grow with the table.

Spark sizes post-shuffle partitions by compressed bytes. Ids and amounts compress so well that one task may get
millions of groups, whose aggregation buffers are many times larger. These operators size partitions by row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from claimloom.operators.joins import split_hot_keys
from claimloom.plans.sizing import estimate_task_count


def repartition_by_key(df: DataFrame, key: str, n_partitions: int | None) -> DataFrame:
    """Repartition by `key` for reuse in later aggregations and joins. If `n_partitions` is None, leave it to Spark."""
    return df.repartition(n_partitions, key) if n_partitions else df


def aggregate_by(
    df: DataFrame, key: str, *aggregates: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `df.groupBy(key, *also_by).agg(*aggregates)`, partitioned by `key` with partitions sized by row count.

    Rows are repartitioned before aggregation, so no task holds more groups than its share of the rows. Hot keys
    would overload a task, so their rows are aggregated before repartitioning. `df` is scanned more than once, so it
    should be materialized.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(key, *also_by).agg(*aggregates)

    n_partitions = estimate_task_count(df)
    regular_df, hot_df = split_hot_keys(df, [key]) if n_partitions else (df, None)
    groups = aggregate(repartition_by_key(regular_df, key, n_partitions))
    # A union of co-partitioned DataFrames keeps their partitioning, so a later join on the key avoids a shuffle.
    return (
        groups
        if hot_df is None
        else groups.unionByName(
            repartition_by_key(aggregate(hot_df), key, n_partitions)
        )
    )
