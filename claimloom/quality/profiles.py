"""Single-pass data profiling for any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based ordinal, `null_rows` and the table's `total_rows`."""
    total_rows = F.col("total_rows")
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        F.array(*map(F.count, df.columns)).alias("filled"),
    )
    return counts_df.select(
        total_rows, F.posexplode("filled").alias("index", "filled_rows")
    ).select(
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("ordinal"),
        (total_rows - F.col("filled_rows")).alias("null_rows"),
        total_rows,
    )


def profile_decimal_columns(df: DataFrame) -> DataFrame:
    """Return each decimal column's exact non-null count, min and max, and approximate distinct count and median.

    The distinct count has a standard error of about 0.6%, and the median is within 0.1% of the true rank.
    Wide tables are sparse, so the table is unpivoted and nulls are filtered out before building the sketches.
    """
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    value = F.col("value")
    stats_df = (
        df.select(F.posexplode(F.array(*decimal_columns)).alias("index", "value"))
        .filter(value.isNotNull())
        .groupBy("index")
        .agg(
            F.count("*").alias("filled_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(value), 15)).alias(
                "distinct_values"
            ),
            F.percentile_approx(value.cast("double"), 0.5, accuracy=1000).alias(
                "median_value"
            ),
        )
    )
    columns_df = df.sparkSession.range(1).select(
        F.posexplode(F.lit(decimal_columns)).alias("index", "column_name")
    )
    return (
        columns_df.join(stats_df, "index", "left")
        .drop("index")
        .fillna(0, ["filled_rows", "distinct_values"])
    )


def load_preview(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest `num_rows` rows, by first column descending, with the table's `total_rows`."""
    key = F.col(df.columns[0])
    # Compute the threshold from the key column alone so the full-width scan can skip nearly every file.
    (threshold,) = (
        df.select(key).orderBy(key.desc()).limit(num_rows).agg(F.min(key)).first()
    )
    latest_df = (
        df.filter((key >= threshold) | key.isNull()).orderBy(key.desc()).limit(num_rows)
    )
    return latest_df.withColumn("total_rows", df.agg(F.count("*")).scalar())
