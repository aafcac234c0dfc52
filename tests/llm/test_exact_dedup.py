"""Tests for Grace hash deduplication, using a dictionary-based implementation as the reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimloom.llm import exact_dedup
from claimloom.llm.exact_dedup import ContentHashTable, mark_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    sort_rows,
    prose,
)
from tests.support import NO_COALESCING, collect_sorted_rows, settings

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def by_dictionary(rows):
    rows_by_text = defaultdict(list)
    for row in rows:
        rows_by_text[row[1] or ""].append(row)
    ranked_groups = [
        sorted(group, key=lambda row: (row[0] is not None, row[0]), reverse=True)
        for group in rows_by_text.values()
    ]
    return sort_rows(
        (*row, group[0][0], len(group), rank == 0)
        for group in ranked_groups
        for rank, row in enumerate(group)
    )


def test_handles_edge_case_rows_and_nearly_identical_texts(spark):
    large_text = EDGE_CASE_ROWS[4][1]
    rows = [
        *EDGE_CASE_ROWS,
        (10, large_text),
        (11, large_text + " "),
        (12, "One"),
        (13, "one"),
        (None, "one"),
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, rows).withColumn("kept", F.lit("replaced"))
    )
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == by_dictionary(rows)
    assert_clashing_columns_preserved(marked_df)


@pytest.mark.parametrize("hot_words", [3, 1000], ids=["short", "longer than a bucket"])
def test_oversized_buckets_are_repartitioned_until_they_fit(
    spark, as_if_large, monkeypatch, hot_words
):
    calls, original_settle = [], exact_dedup._settle
    monkeypatch.setattr(
        exact_dedup,
        "_settle",
        lambda *args, **kwargs: calls.append(1) or original_settle(*args, **kwargs),
    )
    rng = random.Random(1)
    hot_text = prose(1, hot_words)
    rows = [
        (doc_id, hot_text if doc_id % 3 == 0 else f"text {rng.randrange(900)}")
        for doc_id in range(2400)
    ]
    marked_df = mark_exact_duplicates(documents(spark, rows), bucket_bytes=6000)
    assert (
        collect_sorted_rows(marked_df, *RESULT_COLUMNS) == by_dictionary(rows)
        and len(calls) >= 3
    )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, hex(id), NULL) AS text"
    )
    with settings(spark, NO_COALESCING):
        partition_counts_df = (
            mark_exact_duplicates(skewed_df)
            .filter("group_size = 10000")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert 0 < max(collect_sorted_rows(partition_counts_df, "count"))[0] < 6000


def test_hash_table_resolves_collisions_by_comparing_content(monkeypatch):
    monkeypatch.setattr(exact_dedup, "xxh3_64_intdigest", lambda content: 2**64 - 1)
    hash_table = ContentHashTable(5)
    slots = [hash_table.slot_of(content) for content in (b"a", b"", b"b", b"a", b"")]
    assert len(set(slots)) == 3 and slots[3:] == slots[:2]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            mark_exact_duplicates(documents(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
