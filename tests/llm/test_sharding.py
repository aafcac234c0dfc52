"""Tests for the external shuffle: row preservation, balanced shards and uniformly random ordering."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    sort_rows,
)
from tests.support import NO_COALESCING, list_part_files, collect_sorted_rows, settings


def assert_balanced_and_contiguous(sharded_df, n_shards):
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes.values(), default=0) - min(sizes[shard] for shard in range(n_shards))
        <= 1
    )


@pytest.mark.parametrize("n_plain", [0, 3000])
def test_writes_each_row_once_in_slot_order(spark, tmp_path, n_plain):
    rows = [*EDGE_CASE_ROWS, *((100 + n, f"text {n % 7}") for n in range(n_plain))]
    with settings(spark, NO_COALESCING):
        sharded_df = shuffle_into_shards(
            documents(spark, rows).withColumn("slot", F.lit("replaced")), 24
        )
        stored_df = write_shards(sharded_df, f"{tmp_path}/out")
    assert collect_sorted_rows(stored_df, "doc_id", "text") == sort_rows(rows)
    assert_balanced_and_contiguous(stored_df, 24)
    assert_clashing_columns_preserved(stored_df)
    for shard_dir in tmp_path.glob("out/shard=*"):
        slots = [
            slot
            for file in list_part_files(str(shard_dir))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(seed, n_partitions):
        docs_df = documents(spark, [(n, "same") for n in range(20_000)]).repartition(
            n_partitions
        )
        return [
            row[2]
            for row in collect_sorted_rows(
                shuffle_into_shards(docs_df, 3, seed), "shard", "slot", "doc_id"
            )
        ]

    shuffled_ids = get_shuffled_ids(1, 1)
    assert shuffled_ids == get_shuffled_ids(1, 7) != get_shuffled_ids(2, 7)
    assert abs(np.corrcoef(shuffled_ids, range(20_000))[0, 1]) < 0.03
    assert np.mean(np.diff(shuffled_ids) > 0) == pytest.approx(0.5, abs=0.01)


def test_duplicate_rows_are_distributed_across_shards(spark):
    rows = [(None, "x" * 100)] * 1000 + [(n, "y") for n in range(2000)]
    sharded_df = shuffle_into_shards(documents(spark, rows), 4, bucket_bytes=5000)
    assert_balanced_and_contiguous(sharded_df, 4)
    assert [
        200 < n < 300
        for _, n in collect_sorted_rows(
            sharded_df.filter("doc_id IS NULL").groupBy("shard").count()
        )
    ] == [True] * 4


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24 and all(880 < count < 1120 for count in counts.values())


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_shards(
                shuffle_into_shards(documents(spark, []), 24), f"{tmp_path}/out"
            ),
            "shard",
        )
        == []
    )
