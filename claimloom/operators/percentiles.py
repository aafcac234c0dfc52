"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import floor_div

# Each bin is about 0.4% wider than the previous one, which limits a group to roughly 22,000 bins.
_BINS_PER_LOG_UNIT = 256


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute `count`, `mean`, `max` and each percentile `p<p>` (the value at rank ceil(p*n/100)) per group.

    `value_col` must contain non-null integers. Spark's built-in exact percentiles collect a group's values in
    a single task. This function instead uses a histogram to find the bin containing each target rank, and
    sorts only the distinct values in those bins.
    """
    value = F.col("_value")
    frequency = F.col("_copies")
    bin_index = F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BINS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_copies"))
        .withColumn("_band", bin_index)
    )
    percentile_bins = _find_percentile_bins(value_counts, keys, percentiles)

    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys, "_band").alias("_cell")
    candidates = value_counts.select(join_key, "_value", "_copies").join(
        percentile_bins.select(join_key, "*"), "_cell"
    )
    last_rank = F.col("_below") + F.sum(frequency).over(
        Window.partitionBy("_cell").orderBy("_value")
    )
    return (
        candidates.withColumn("_last_rank", last_rank)
        .groupBy(*keys, "count")
        .agg(
            (F.max("_sum").cast("double") / F.col("count")).alias("mean"),
            F.max("_max").alias("max"),
            *(
                F.min(F.when(F.col("_last_rank") >= _nearest_rank(p), value)).alias(
                    f"p{p}"
                )
                for p in percentiles
            ),
        )
    )


def _find_percentile_bins(
    value_counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the bins containing a target rank, with group totals and the row count of all lower bins (`_below`)."""
    group_window = Window.partitionBy(*keys)
    histogram = value_counts.groupBy(*keys, "_band").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_value").cast("decimal(19,0)") * F.col("_copies")).alias("_sum"),
        F.max("_value").alias("_max"),
    )
    totals = {
        "_below": F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows"),
        "count": F.sum("_rows").over(group_window),
        "_sum": F.sum("_sum").over(group_window),
        "_max": F.max("_max").over(group_window),
    }
    contains_rank = [
        (_nearest_rank(percentile) - F.col("_below")).between(1, F.col("_rows"))
        for percentile in percentiles
    ]
    return histogram.withColumns(totals).filter(
        F.array_contains(F.array(*contains_rank), True)
    )


def _nearest_rank(percentile: int) -> Column:
    return F.greatest(floor_div(F.col("count") * percentile + 99, 100), F.lit(1))
