"""Deduplicate the override table to one row per result key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import epoch_micros


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return the most recently modified row per result key, with the number of duplicates in `dropped_rows`.

    Ties are broken by the remaining columns in schema order, ascending. Nulls always sort last. A single
    aggregation selects the row and counts duplicates, so hot keys are partially aggregated before the shuffle.
    """
    tiebreak_columns = [
        column
        for column in overrides.columns
        if column not in ("result_key_id", "modified_date")
    ]
    sort_keys = {
        "age": -epoch_micros(F.col("modified_date")),
        **{column: F.col(column) for column in tiebreak_columns},
    }
    sort_fields = [
        field
        for name, value in sort_keys.items()
        for field in (value.isNull(), value.alias(name))
    ]
    return (
        overrides.groupBy("result_key_id")
        .agg(
            F.min(F.struct(*sort_fields, "modified_date")).alias("latest"),
            (F.count("*") - 1).alias("dropped_rows"),
        )
        .select("result_key_id", "latest.*", "dropped_rows")
        .select(*overrides.columns, "dropped_rows")
    )
