"""Joins that handle skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.plans.lineage import materialize_measured
from claimloom.plans.sizing import (
    input_bytes,
    is_broadcastable,
    is_small_input,
    get_shuffle_partitions,
)

# Salt buckets per task under an even load. A key is hot if its rows exceed one bucket.
_SALT_BUCKETS_PER_TASK = 4
# Hot key detection samples about this many bytes, and at least this fraction of the input.
_SAMPLE_BYTES = 2**20
_MIN_FRACTION = 0.001
# Fewer sampled rows than this are not enough to tell whether a key is hot.
_MIN_SAMPLED_ROWS = 10
# Broadcast a lookup table if its input files total at most this many bytes.
_LOOKUP_BYTES = 4 * 2**20


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "right", "left_semi", "left_anti"] = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, salting the hot keys of `left` to spread them over several tasks.

    Each hot key's rows are split into salt buckets, and its rows in `right` are replicated to every bucket.
    Adaptive query execution is not reliable here: it skips skew handling when one side is already partitioned
    by the join key, such as after an aggregation. Detecting hot keys takes an extra scan of the keys of `left`,
    so it should be materialized rather than the result of a long plan.

    The salt is derived from the `spread_by` column if given, and otherwise from the input partition id, which
    also separates identical rows. Both are deterministic across task retries.
    """
    keys = list(keys)
    skip_salting = is_small_input(left) or (how != "right" and is_broadcastable(right))
    hot_keys = None if skip_salting else _find_hot_keys(left, keys)
    if hot_keys is None:
        return left.join(right, keys, how)

    n_buckets = F.coalesce("_shards", F.lit(1))
    salt_source = F.xxhash64(spread_by) if spread_by else F.spark_partition_id()
    salted = (
        _join_salt_bucket_counts(left, hot_keys, keys)
        .withColumn("_shard", F.pmod(salt_source, n_buckets))
        .drop("_shards")
    )
    replicated = _join_salt_bucket_counts(right, hot_keys.dropna(), keys).withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined = salted.withColumn("_matched", F.lit(True)).join(
        replicated, [*keys, "_shard"], how
    )
    if how == "right":
        # A hot key always has matches, so a replica in an empty salt bucket must not appear as an unmatched row.
        joined = joined.filter(F.col("_matched") | F.col("_shards").isNull())
    return joined.drop("_shard", "_shards", "_matched")


def with_salt_bucket_counts(
    rows: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add the number of salt buckets needed to group by each row's key, which is 1 unless the key is hot."""
    hot_keys = None if is_small_input(rows) else _find_hot_keys(rows, list(keys))
    if hot_keys is None:
        return rows.withColumn(output_column, F.lit(1).cast("bigint"))
    return (
        _join_salt_bucket_counts(rows, hot_keys, list(keys))
        .withColumn(output_column, F.coalesce("_shards", F.lit(1)))
        .drop("_shards")
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with regular keys and those with hot keys. The latter is None if no key is hot."""
    hot_keys = None if is_small_input(rows) else _find_hot_keys(rows, list(keys))
    if hot_keys is None:
        return rows, None
    with_counts = _join_salt_bucket_counts(rows, hot_keys, list(keys))
    is_hot = F.col("_shards").isNotNull()
    return with_counts.filter(~is_hot).drop("_shards"), with_counts.filter(is_hot).drop(
        "_shards"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"],
    max_bytes: int = _LOOKUP_BYTES,
) -> DataFrame:
    """Join a low-cardinality lookup table, where skew is expected. Broadcast it if its files are small enough."""
    if input_bytes(lookup) <= max_bytes:
        return rows.join(F.broadcast(lookup), key, how)
    return join_skewed(rows, lookup, [key], how)


def prefilter_by_keys(rows: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Prefilter to rows whose `key` is in the materialized `filter_df`, without a shuffle. Other rows may remain.

    The key range is pushed down to the scan, which skips files outside it. If Spark considers the keys
    small enough to broadcast, a semi join also drops the non-matching rows within the range.
    """
    if is_small_input(rows):
        return rows
    keys = filter_df.select(key)
    # Collect the bounds as strings, since a round trip through Python would add a time zone to a TIMESTAMP_NTZ.
    bounds = keys.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    in_range = rows.filter(
        F.col(key).between(
            *(F.lit(bound).cast(keys.schema[key].dataType) for bound in bounds)
        )
    )
    return (
        in_range.join(keys, key, "left_semi").select(rows.columns)
        if is_broadcastable(keys)
        else in_range
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts in `_shards`, or None if no key is hot.

    The number of hot keys cannot exceed the total bucket count, which bounds the broadcast regardless of
    data size. Sampling affects only how work is distributed, never the join result. The hot keys are
    materialized so that both sides of the join see the same set.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    fraction = max(_SAMPLE_BYTES / max(input_bytes(rows), _SAMPLE_BYTES), _MIN_FRACTION)
    sample_count = F.col("_sampled")
    is_key = F.col("_is_key")
    top_keys, metrics = materialize_measured(
        rows.select(keys)
        .sample(fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(F.count("*").alias("_sampled"), (F.grouping_id() == 0).alias("_is_key"))
        .orderBy(sample_count.desc())
        .limit(total_buckets + 1),
        "hot-keys",
        total=F.zeroifnull(F.max(sample_count)),
        hottest=F.zeroifnull(F.max(F.when(is_key, sample_count))),
    )
    bucket_size = max(metrics["total"] / total_buckets, _MIN_SAMPLED_ROWS)
    if metrics["hottest"] <= bucket_size:
        return None
    return top_keys.filter(is_key & (sample_count > bucket_size)).select(
        *keys, F.ceil(sample_count / bucket_size).alias("_shards")
    )


def _join_salt_bucket_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        F.broadcast(hot_keys.withColumnsRenamed(aliases)), join_condition, "left"
    ).drop(*aliases.values())
