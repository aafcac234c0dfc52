"""Skew-resistant running totals, row numbers and lag, without a window over an entire group.

A window sends all rows for a key to a single task. These operators split the sort order into *slices*, defined by
coarse-to-fine expressions that are non-decreasing in that order, such as month and then day.
Each slice is a small window partition, with one extra carry row holding the aggregate of the preceding slices.
Slices are materialized or derived from values, so task retries after executor loss give the same results.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimloom.plans.lineage import materialize

_WINDOW_BITS = 22


def build_id_slices(df: DataFrame, id_col: str) -> list[Column]:
    """Build slice expressions for a unique bigint column, based on its range in `df`.

    The bits of the ID range are split evenly across levels, and wider ranges get more levels,
    so window partitions are limited to about 2**22 rows regardless of the ID distribution.
    """
    min_id, max_id = df.agg(
        F.zeroifnull(F.min(id_col)), F.zeroifnull(F.max(id_col))
    ).first()
    range_bits = (max_id - min_id).bit_length()
    num_levels = max(2, math.ceil(range_bits / _WINDOW_BITS))
    return [
        F.shiftright(id_col, range_bits * level // num_levels)
        for level in range(num_levels - 1, 0, -1)
    ]


def with_balanced_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Materialize `df` with a `slice` ID that range-partitions it evenly by `order`, splitting ties if needed.

    This costs a sort. Use it for sort keys that may be skewed, such as event times.
    """
    partitioned_df = df.repartitionByRange(*order, F.xxhash64(*df.columns))
    return materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id()), "slices"
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
) -> DataFrame:
    """Add the cumulative sum of `amount` within each key, including the current row."""
    scanned_df = _exclusive_scan(
        df.withColumn("_value", amount), F.sum, keys, order, slices
    )
    return scanned_df.withColumn(
        output_col, F.zeroifnull("_before") + F.zeroifnull("_value")
    ).drop("_value", "_before")


def number_rows(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
) -> DataFrame:
    """Add consecutive 1-based row numbers within each key, or across the whole table if `keys` is empty."""
    return with_running_total(
        df, output_col, F.lit(1).cast("bigint"), keys, order, slices
    )


def with_previous_row(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the previous row as a struct column, which is null for the first row of each key."""
    # Scan all keys as one sequence to carry only one row per slice rather than one per key.
    sort_cols = [*keys, *order]
    row_struct = F.struct(
        *sort_cols, *(column for column in df.columns if column not in sort_cols)
    )
    scanned_df = _exclusive_scan(
        with_balanced_slices(df, sort_cols).withColumn("_value", row_struct),
        F.max,
        [],
        sort_cols,
        [F.col("slice")],
    )
    same_key = F.struct(
        *(F.col("_before")[key].alias(key) for key in keys)
    ) == F.struct(*keys)
    return scanned_df.select(
        *df.columns, F.when(same_key, F.col("_before")).alias(output_col)
    )


def _exclusive_scan(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
) -> DataFrame:
    """Add `_before`, the result of `agg_func` over `_value` for all preceding rows with the same keys."""
    if not slices:
        return df.withColumn(
            "_before", agg_func("_value").over(_preceding_rows_window(keys, order))
        )

    slice_cols = [f"_slice_{level}" for level in range(len(slices))]
    sliced_df = df.withColumns(dict(zip(slice_cols, slices)))
    slice_totals = sliced_df.groupBy(*keys, *slice_cols).agg(
        agg_func("_value").alias("_value")
    )
    carry_rows = (
        _exclusive_scan(
            slice_totals,
            agg_func,
            keys,
            slice_cols[-1:],
            [F.col(slice_col) for slice_col in slice_cols[:-1]],
        )
        .filter(F.col("_before").isNotNull())
        .select(
            *keys,
            *slice_cols,
            F.col("_before").alias("_value"),
            F.lit(False).alias("_is_row"),
        )
    )
    return (
        sliced_df.withColumn("_is_row", F.lit(True))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            "_before",
            agg_func("_value").over(
                _preceding_rows_window([*keys, *slice_cols], ["_is_row", *order])
            ),
        )
        .filter("_is_row")
        .select(*df.columns, "_before")
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
