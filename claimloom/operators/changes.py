"""Inserts, updates, column defaults and id generation, expressed as DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

from claimloom.operators.joins import join_skewed
from claimloom.operators.running import number_rows
from claimloom.plans.sizing import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def anti_join(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in `target`. Appending them gives an idempotent insert."""
    return join_skewed(df, target.select(*keys).distinct(), keys, "left_anti").select(
        df.columns
    )


def semi_join(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are in `target`."""
    return join_skewed(df, target.select(*keys).distinct(), keys, "left_semi").select(
        df.columns
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column], marker: str
) -> DataFrame:
    """Apply `assignments` to the rows that match `condition`, and flag them in the non-null column `marker`."""
    is_match = condition.eqNullSafe(True)
    updates = {
        column: F.when(is_match, value).otherwise(F.col(column))
        for column, value in assignments.items()
    }
    return df.withColumns({**updates, marker: is_match})


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    marker: str,
) -> DataFrame:
    """Apply `assignments` to the rows of `target` that match a row in `source`, and flag them in `marker`.

    `source` must have at most one row per key, and key comparison is null-safe. Assignments may reference
    columns from both tables, so their non-key column names must differ. The row count does not change.
    """
    join_key = F.struct(*keys).alias("_key")
    changes = source.select(
        join_key, *(column for column in source.columns if column not in keys)
    )
    joined = join_skewed(
        target.select("*", join_key),
        changes.withColumn(marker, F.lit(True)),
        ["_key"],
        "left",
    )
    return update_where(joined, F.col(marker), assignments, marker).select(
        *target.columns, marker
    )


def apply_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Conform `df` to `schema`. Missing columns get their default or null; explicit nulls are preserved."""
    with_defaults = df.withColumns(
        {
            column: value
            for column, value in defaults.items()
            if column not in df.columns
        }
    )
    quoted_columns = {column: f"`{column}`" for column in with_defaults.columns}
    return with_defaults.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {_get_dataframe_type(field)}) AS `{field.name}`"
            for field in schema
        )
    )


def get_max_ids(df: DataFrame, *columns: str) -> tuple[int, ...]:
    """Return the maximum of each id column, or 0 if the column has no values."""
    return tuple(df.agg(*(F.zeroifnull(F.max(column)) for column in columns)).first())


def assign_ids(
    df: DataFrame, id_column: str, last_id: int, unique_key: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids starting at `last_id` + 1. The `unique_key` columns must identify each row.

    Rows are numbered in hash buckets, several per shuffle partition, so the load is balanced for any data
    distribution and a retried task assigns the same ids.
    """
    n_buckets = 16 * get_shuffle_partitions(df.sparkSession)
    numbered = number_rows(
        df,
        id_column,
        [],
        unique_key,
        [F.pmod(F.xxhash64(*unique_key), F.lit(n_buckets))],
    )
    return numbered.withColumn(id_column, F.col(id_column) + last_id)


def _get_dataframe_type(field: StructField) -> str:
    """Return the field's DataFrame type name, mapping varchar to string since DataFrames have no length limits."""
    return (
        "string"
        if isinstance(field.dataType, VarcharType)
        else field.dataType.simpleString()
    )
