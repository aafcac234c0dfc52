"""Build training shards in a seeded random order using a two-pass external shuffle.

The first pass hashes rows uniformly into buckets that fit in memory. The second shuffles each bucket with
Fisher-Yates and writes it. Concatenating the buckets gives a uniform permutation of the table, which is split
into contiguous shards of equal row counts.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import map_groups, unpack_row
from claimloom.operators.running import with_running_total
from claimloom.plans.lineage import materialize, materialize_measured

BUCKET_BYTES = 16 * 2**20

# Estimated memory per row, excluding the key columns.
_ROW_BYTES = 256
# Use enough buckets to keep every task busy, even for a small table.
_MIN_BUCKETS = 1024
# A bucket may exceed its target size by this factor.
_TOLERANCE = 4


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` within it. Shard row counts differ by at most 1.

    `key_columns` should uniquely identify rows and account for most of their size. The order then depends only on
    the keys and `seed`, regardless of partitioning. Null, empty and long values are valid keys. Duplicate rows and
    rows with equal keys each get their own slot. Other columns pass through, but existing `shard` and `slot` columns
    are overwritten. If there are fewer rows than shards, some shards are empty.
    """
    row_size = sum(
        (
            F.zeroifnull(F.octet_length(F.col(key).cast("string")))
            for key in key_columns
        ),
        F.lit(_ROW_BYTES),
    )
    hashed_df = df.select(
        F.xxhash64(F.lit(seed), *key_columns).alias("hash"),
        row_size.alias("size"),
        F.struct("*").alias("row"),
    )
    buckets_df, n_buckets, metrics = _plan_buckets(hashed_df, bucket_bytes)
    if metrics["overfull"]:
        # Only duplicate keys cause bucket skew. Salt the hash with a row ID, materialized to keep it stable.
        hashed_df = materialize(
            hashed_df.withColumn(
                "hash", F.xxhash64("hash", F.monotonically_increasing_id())
            ),
            "numbered",
        )
        buckets_df, n_buckets, metrics = _plan_buckets(hashed_df, bucket_bytes)
    shard_starts = np.array(
        [metrics["rows"] * shard // n_shards for shard in range(n_shards)]
    )

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        end_offset = pc.max(bucket["stop"]).as_py()
        bucket_id = bucket["bucket"][0].as_py()
        sorted_indices = pc.sort_indices(bucket["hash"])[:-1]
        permutation = sorted_indices.take(
            fisher_yates(
                len(sorted_indices), np.random.default_rng([seed % 2**64, bucket_id])
            )
        )
        positions = np.arange(end_offset - len(permutation), end_offset)
        shard_ids = np.searchsorted(shard_starts, positions, "right") - 1
        return (
            bucket.take(permutation)
            .append_column("shard", pa.array(shard_ids, pa.int32()))
            .append_column("slot", pa.array(positions - shard_starts[shard_ids]))
        )

    # Add a sentinel row to each bucket to carry its end offset. Its hash is null, so it sorts last.
    offsets_df = with_running_total(
        buckets_df, "stop", F.col("rows"), [], ["bucket"], [F.shiftright("bucket", 6)]
    )
    bucketed_df = hashed_df.select(
        F.pmod("hash", F.lit(n_buckets)).alias("bucket"), "hash", "row"
    ).unionByName(
        materialize(offsets_df.select("bucket", "stop"), "stops"),
        allowMissingColumns=True,
    )
    # Range partitioning keeps adjacent buckets together, so each task writes to only a few shards.
    shuffled_df = map_groups(
        bucketed_df.repartitionByRange("bucket"),
        ["bucket"],
        shuffle_bucket,
        "shard int, slot bigint",
    )
    return unpack_row(shuffled_df, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to the new folder `path`, partitioned by `shard` and sorted by `slot`, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(n: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(n)`."""
    permutation = list(range(n))
    for i, j in enumerate(rng.integers(np.arange(n), n).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _plan_buckets(
    hashed_df: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, int, dict]:
    """Return per-bucket row counts, the number of buckets, and metrics counting total `rows` and `overfull` buckets."""
    sizes_df, metrics = materialize_measured(
        hashed_df.select("hash", "size"), "sizes", size=F.zeroifnull(F.sum("size"))
    )
    n_buckets = max(_MIN_BUCKETS, math.ceil(metrics["size"] / bucket_bytes))
    buckets_df, metrics = materialize_measured(
        sizes_df.groupBy(F.pmod("hash", F.lit(n_buckets)).alias("bucket")).agg(
            F.count("*").alias("rows"),
            (F.sum("size") - F.max("size")).alias("size_besides_longest"),
        ),
        "buckets",
        rows=F.zeroifnull(F.sum("rows")),
        overfull=F.count_if(F.col("size_besides_longest") > _TOLERANCE * bucket_bytes),
    )
    return buckets_df, n_buckets, metrics
