"""Sorting, top-N rows per key, and runs of consecutive values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# For limits up to this many rows per key, Spark applies the window group limit map-side, before the shuffle.
MAX_FIRST_ROWS = 1000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key. Even a hot key shuffles at most that many rows per map task."""
    if limit > MAX_FIRST_ROWS:
        raise ValueError(
            f"Keeping over {MAX_FIRST_ROWS} rows per key needs `number_rows`."
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort `df`, breaking ties by input partition id so that a skewed sort key still spans many tasks."""
    return (
        df.withColumn("_split", F.spark_partition_id())
        .orderBy(*order_by, "_split")
        .drop("_split")
    )


def with_streak_id(
    df: DataFrame, output_column: str, keys: Sequence[str], position: Column
) -> DataFrame:
    """Add an id for each run of consecutive integer positions within a key.

    `df` must have one row per key and position. Positions are days or hours, so the date range bounds the
    size of each window partition.
    """
    return df.withColumn(
        output_column,
        position - F.row_number().over(Window.partitionBy(*keys).orderBy(position)),
    )
