"""Queries that find violations of key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.changes import union_all
from claimloom.operators.grouping import aggregate_by


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key value, plus one row covering all keys that contain a null.

    The output columns are `problem`, `key_value` (the key's parts joined by '|') and `row_count`.
    """
    is_non_null = ~F.array_contains(
        F.array(*(F.col(column).isNull() for column in keys)), True
    )
    return (
        df.groupBy(
            [F.when(is_non_null, F.col(column)).alias(column) for column in keys]
        )
        .agg(F.count("*").alias("row_count"))
        .filter(~is_non_null | (F.col("row_count") > 1))
        .select(
            F.when(is_non_null, "duplicate").otherwise("null").alias("problem"),
            F.when(
                is_non_null,
                F.concat_ws("|", *(F.col(column).cast("string") for column in keys)),
            ).alias("key_value"),
            "row_count",
        )
    )


def find_orphans(children: Mapping[str, DataFrame], parent_ids: DataFrame) -> DataFrame:
    """Return the non-null foreign keys missing from the parent, with their row counts, per named child column.

    Each input DataFrame must have exactly one column. All children are checked in a single scan of the parent.
    """
    child_ids = union_all(
        child.toDF("missing_id")
        .dropna()
        .select(F.lit(name).alias("child_column"), "missing_id")
        for name, child in children.items()
    )
    id_counts = aggregate_by(
        child_ids,
        "missing_id",
        F.count("*").alias("row_count"),
        also_by=["child_column"],
    )
    orphans = id_counts.join(parent_ids.toDF("missing_id"), "missing_id", "left_anti")
    return orphans.select("child_column", "missing_id", "row_count")
