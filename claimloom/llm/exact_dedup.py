"""Exact deduplication using Grace hash partitioning.

Records are hash-partitioned by text. A bucket that fits in memory is deduplicated with an open-addressing hash
table that compares full texts, so hash collisions never merge distinct texts. An oversized bucket is salted into
sub-partitions that fit. These are deduplicated and spilled to shared storage, and the retained records are
repartitioned with a new seed. Even a hot key that makes up most of the corpus is never concentrated in one task.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from claimloom.llm.tasks import map_groups, unpack_row
from claimloom.operators.joins import join_lookup
from claimloom.plans.lineage import materialize, materialize_measured
from claimloom.plans.sizing import get_shuffle_partitions

BUCKET_BYTES = 32 * 2**20

# Per-record memory overhead, excluding the text.
_RECORD_BYTES = 256
# Lower bound on bucket capacity when shrinking buckets to increase parallelism.
_SMALL_BUCKET_BYTES = 2**18
# Ratio of capacity to average bucket size, chosen so that few buckets overflow by chance
# and each task gets many buckets.
_HEADROOM_FACTOR = 32
# A bucket can hold this many records regardless of their size, so every recursion level makes progress.
_MIN_RECORDS = 16


def mark_exact_duplicates(
    rows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Annotate each row with the `keep_id` and `group_size` of its duplicate group, and a `kept` flag.

    Texts are compared byte for byte regardless of length, and null is treated as an empty string. Exactly one row
    per group is marked as kept: the one with the largest id. Null ids rank lowest and ties are broken arbitrarily.
    Identical rows are each counted and returned. Other columns are preserved, but existing columns named like the
    three output columns are overwritten. Empty input returns an empty result.
    """
    text = F.col(text_column).cast("string")
    records = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.coalesce(text, F.lit("")).cast("binary").alias("content"),
        F.lit(1).cast("bigint").alias("copies"),
        F.xxhash64(id_column, F.spark_partition_id()).alias("ticket"),
        text.isNotNull().alias("has_text"),
        F.struct("*").withField(text_column, F.lit("")).alias("row"),
    )
    output_columns = {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    output_columns[text_column] = F.when(
        F.col("has_text"), F.col("content").cast("string")
    )
    return unpack_row(_settle(records, bucket_bytes, level=0), **output_columns)


def _settle(records: DataFrame, capacity: int, level: int) -> DataFrame:
    """Recursively mark duplicates with `keep_id`, `group_size` and `kept`. Each record represents `copies` rows."""
    content_hash = F.xxhash64(F.lit(level), "content")
    size = F.length("content").cast("bigint") + _RECORD_BYTES
    sizes_df, metrics = materialize_measured(
        records.select(content_hash.alias("hash"), size.alias("size")),
        "sizes",
        total=F.zeroifnull(F.sum("size")),
    )
    if level == 0:
        bytes_per_partition = metrics["total"] // get_shuffle_partitions(
            records.sparkSession
        )
        capacity = min(capacity, max(bytes_per_partition, _SMALL_BUCKET_BYTES))
    n_buckets = F.lit(1 + math.ceil(_HEADROOM_FACTOR * metrics["total"] / capacity))
    overflow_df, metrics = materialize_measured(
        sizes_df.groupBy(F.pmod("hash", n_buckets).alias("bucket"))
        .agg(
            (F.sum(F.least("size", F.lit(capacity / _MIN_RECORDS))) / capacity).alias(
                "load"
            )
        )
        .filter(F.col("load") > 1)
        .select("bucket", F.ceil(2 * F.col("load")).alias("parts")),
        "overflow",
        buckets=F.count("*"),
    )

    bucketed_df = records.withColumn("bucket", F.pmod(content_hash, n_buckets))
    columns = [*records.columns, "keep_id", "group_size", "kept"]
    if not metrics["buckets"]:
        return _mark_duplicates_by_bucket(bucketed_df, ["bucket"]).select(columns)

    salted_df = join_lookup(bucketed_df, overflow_df, "bucket", "left")
    salted_df = salted_df.withColumn(
        "part", F.pmod(F.xxhash64(F.lit(level), "ticket"), "parts")
    )
    in_memory_df = _mark_duplicates_by_bucket(
        salted_df.filter(F.col("parts").isNull()), ["bucket"]
    )
    spilled_df = _mark_duplicates_by_bucket(
        salted_df.filter(F.col("parts").isNotNull()), ["bucket", "part"]
    )
    spilled_df = materialize(
        spilled_df.withColumn("entry", F.struct("bucket", "part", "slot")), "spill"
    )
    representatives_df = spilled_df.filter("kept").select(
        "id",
        "content",
        F.col("group_size").alias("copies"),
        F.col("entry").alias("ticket"),
    )
    global_results_df = _settle(representatives_df, capacity, level + 1).select(
        F.col("ticket").alias("entry"),
        "keep_id",
        "group_size",
        F.col("kept").alias("prevailed"),
    )
    resolved_df = spilled_df.drop("keep_id", "group_size").join(
        global_results_df, "entry"
    )
    resolved_df = resolved_df.withColumn("kept", F.col("kept") & F.col("prevailed"))
    return in_memory_df.select(columns).unionByName(resolved_df.select(columns))


def _mark_duplicates_by_bucket(records: DataFrame, keys: list[str]) -> DataFrame:
    return map_groups(
        records,
        keys,
        _mark_bucket_duplicates,
        "slot bigint, keep_id bigint, group_size bigint, kept boolean",
    )


def _mark_bucket_duplicates(bucket: pa.Table) -> pa.Table:
    hash_table = ContentHashTable(bucket.num_rows)
    slots = [hash_table.slot_of(content) for content in bucket["content"].to_pylist()]
    ids = bucket["id"].to_pylist()
    ranks = [-math.inf if value is None else value for value in ids]
    keep_rows = [None] * hash_table.size
    group_sizes = [0] * hash_table.size
    for row, (slot, copies) in enumerate(zip(slots, bucket["copies"].to_pylist())):
        group_sizes[slot] += copies
        if keep_rows[slot] is None or ranks[row] > ranks[keep_rows[slot]]:
            keep_rows[slot] = row
    return (
        bucket.append_column("slot", pa.array(slots, pa.int64()))
        .append_column(
            "keep_id", pa.array([ids[keep_rows[slot]] for slot in slots], pa.int64())
        )
        .append_column(
            "group_size", pa.array([group_sizes[slot] for slot in slots], pa.int64())
        )
        .append_column(
            "kept", pa.array([keep_rows[slot] == row for row, slot in enumerate(slots)])
        )
    )


class ContentHashTable:
    """Open-addressing hash table (linear probing, load factor at most 0.5) with one slot per distinct value."""

    def __init__(self, max_entries: int):
        self.size = 1 << (2 * max_entries).bit_length()
        self._contents: list[bytes | None] = [None] * self.size

    def slot_of(self, content: bytes) -> int:
        """Return the slot holding exactly `content`, inserting it if absent."""
        slot = xxh3_64_intdigest(content) % self.size
        while self._contents[slot] is not None and self._contents[slot] != content:
            slot = (slot + 1) % self.size
        self._contents[slot] = content
        return slot
