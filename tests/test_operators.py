"""Test the generic operators against brute-force implementations and check how they handle data skew."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators import (
    changes,
    constraints,
    graphs,
    intervals,
    ordering,
    pages,
    running,
)
from claimloom.operators.joins import join_lookup, join_skewed, prefilter_by_keys
from claimloom.operators.percentiles import summarize_distribution
from claimloom.plans import sizing
from tests import support
from tests.support import create_dataframe, collect_sorted_rows

FIXED_SHUFFLE_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
BIGINTS = strategies.integers(-(2**63), 2**63 - 1)


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("spread_by", ["id", None])
@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_skewed_join_matches_regular_join(spark, as_if_large, how, spread_by):
    keys = [1] * 60 + [2] * 40 + [None] * 40 + [3] * 11 + list(range(4, 30))
    skewed_df = create_dataframe(spark, "id bigint, key bigint", list(enumerate(keys)))
    lookup_df = create_dataframe(
        spark,
        "key bigint, label string",
        [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (99, "e"), (None, "f")],
    )
    assert collect_sorted_rows(
        join_skewed(skewed_df, lookup_df, ["key"], how, spread_by)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    skewed_df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") < 10_000, hot_key).otherwise(F.col("id"))
    )
    lookup_df = spark.range(20_000).groupBy(F.col("id").alias("key")).count()
    with support.settings(spark, FIXED_SHUFFLE_PARTITIONS):
        assert (
            get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.5
        )
        assert (
            get_max_partition_fraction(
                join_skewed(skewed_df, lookup_df, ["key"], "left", "id")
            )
            < 0.15
        )


@pytest.mark.parametrize(
    "max_bytes, join", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, as_if_large, capsys, max_bytes, join
):
    joined_df = join_lookup(
        spark.range(9), spark.range(5, 20), "id", "inner", max_bytes
    )
    joined_df.explain()
    assert join in capsys.readouterr().out and collect_sorted_rows(joined_df) == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]


def test_prefilter_keeps_only_rows_within_key_range(spark, as_if_large):
    hours = [(datetime(2025, 3, 9, hour),) for hour in range(10)]
    df = create_dataframe(spark, "at timestamp_ntz", hours)
    keys_df = create_dataframe(spark, "at timestamp_ntz", [hours[2], hours[5]])
    assert collect_sorted_rows(prefilter_by_keys(df, keys_df, "at")) == hours[2:6]
    assert prefilter_by_keys(df, keys_df.limit(0), "at").isEmpty()


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    ids=strategies.lists(
        BIGINTS | strategies.integers(-40, 40), unique=True, max_size=60
    )
)
def test_row_numbers_follow_id_order_for_any_distribution(spark, ids):
    df = create_dataframe(
        spark,
        "key string, id bigint",
        [((None, "a")[id_ % 3 == 0], id_) for id_ in ids],
    )
    numbered_df = running.number_rows(
        df, "place", ["key"], ["id"], running.build_id_slices(df, "id")
    )
    expected = [
        (id_, sum(other <= id_ and (other % 3 == 0) == (id_ % 3 == 0) for other in ids))
        for id_ in sorted(ids)
    ]
    assert collect_sorted_rows(numbered_df, "id", "place") == expected


def test_running_totals_and_previous_rows_cross_slice_boundaries(spark):
    rng = random.Random(2)
    data = [
        (rng.choice(["a", "b", None]), event_time, rng.choice([None, -3, 0, 5]))
        for event_time in range(0, 900, 7)
    ]
    df = create_dataframe(spark, "key string, at bigint, amount bigint", data)
    slices = [F.floor(F.col("at") / 200), F.floor(F.col("at") / 20)]
    totals_df = running.with_running_total(
        df, "total", F.col("amount"), ["key"], ["at"], slices
    )
    with support.settings(spark, FIXED_SHUFFLE_PARTITIONS):
        result_df = running.with_previous_row(totals_df, "previous", ["key"], ["at"])

    totals = Counter()
    previous_by_key = {}
    expected = []
    for key, event_time, amount in data:
        totals[key] += amount or 0
        expected.append((event_time, totals[key], previous_by_key.get(key)))
        previous_by_key[key] = (key, event_time, amount, totals[key])
    assert collect_sorted_rows(result_df, "at", "total", "previous") == expected


def test_single_group_is_processed_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", F.lit(1))
    with support.settings(spark, FIXED_SHUFFLE_PARTITIONS):
        numbered_df = running.number_rows(
            df, "place", ["key"], ["id"], running.build_id_slices(df, "id")
        )
        assert get_max_partition_fraction(numbered_df) < 0.15
        assert (
            get_max_partition_fraction(changes.assign_ids(df, "new_id", 0, ["id"]))
            < 0.15
        )
        assert (
            get_max_partition_fraction(
                running.with_previous_row(df, "previous", ["key"], ["id"])
            )
            < 0.3
        )


def test_sort_distributes_equal_keys_across_partitions(spark):
    df = spark.range(20_000, numPartitions=16).select((F.col("id") < 0).alias("key"))
    with support.settings(spark, FIXED_SHUFFLE_PARTITIONS):
        assert get_max_partition_fraction(ordering.sort_rows(df, "key")) < 0.2


def test_generated_ids_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("name"))
    first, second = (
        collect_sorted_rows(changes.assign_ids(df.repartition(n), "id", 40, ["name"]))
        for n in (1, 7)
    )
    assert first == second
    assert sorted(id_ for _, id_ in first) == list(range(41, 541))


def test_update_changes_each_matching_row_once_and_is_null_safe(spark):
    target_df = create_dataframe(
        spark, "key int, value string", [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    )
    source_df = create_dataframe(
        spark, "key int, suffix string", [(1, "!"), (None, "?"), (3, "#")]
    )
    updated_df = changes.update_from(
        target_df, source_df, ["key"], {"value": F.concat("value", "suffix")}, "changed"
    )
    assert collect_sorted_rows(updated_df) == [
        (1, "a!", True),
        (1, "a!", True),
        (2, None, False),
        (None, "b?", True),
    ]


def test_defaults_fill_missing_columns_but_preserve_explicit_nulls(spark):
    df = create_dataframe(spark, "extra int, given int", [(9, None)])
    schema = StructType.fromDDL("omitted varchar(3), given bigint, bare date")
    result_df = changes.apply_defaults(
        df, schema, {"omitted": F.lit("x"), "given": F.lit(1)}
    )
    assert result_df.dtypes == [
        ("omitted", "string"),
        ("given", "bigint"),
        ("bare", "date"),
    ]
    assert collect_sorted_rows(result_df) == [("x", None, None)]


def test_key_violations_distinguish_keys_with_same_string_representation(spark):
    df = create_dataframe(
        spark,
        "a string, b string",
        [("x|", "y"), ("x", "|y"), ("", ""), ("", ""), (None, "y"), ("x", None)],
    )
    assert collect_sorted_rows(constraints.find_key_violations(df, ["a", "b"])) == [
        ("duplicate", "|", 2),
        ("null", None, 2),
    ]


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "one": [5],
        "copies": [7] * 300 + [8],
        "close": [10**15 + rng.randrange(50) for _ in range(200)],
        None: [rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 12)) for _ in range(777)]
        + [0],
    }
    df = create_dataframe(
        spark,
        "key string, value bigint",
        [(key, value) for key in groups for value in groups[key]],
    )
    percentiles = [0, 1, 50, 95, 100]
    result = {
        row.key: row
        for row in summarize_distribution(df, ["key"], "value", percentiles).collect()
    }
    assert result.keys() == groups.keys()
    for key, values in groups.items():
        ranks = [
            max(math.ceil(percentile * len(values) / 100), 1)
            for percentile in percentiles
        ]
        assert [result[key][f"p{percentile}"] for percentile in percentiles] == [
            sorted(values)[rank - 1] for rank in ranks
        ]
        assert (result[key]["count"], result[key]["max"]) == (len(values), max(values))
        assert result[key]["mean"] == pytest.approx(sum(values) / len(values))


def generate_random_intervals():
    rng = random.Random(4)
    base_time = datetime(1969, 12, 31, 22)
    interval_rows = [(1, "endless", datetime(1900, 1, 1), datetime(9999, 12, 31))]
    for _ in range(250):
        start = base_time + timedelta(minutes=rng.randrange(300))
        duration = timedelta(seconds=rng.choice([0.000001, 1, 60, 120, 3600, 400_000]))
        interval_rows.append(
            (rng.choice([1, 1, 2]), f"job{rng.randrange(12)}", start, start + duration)
        )
    return sorted(set(interval_rows))


INTERVALS_SCHEMA = "key int, owner string, start timestamp_ntz, stop timestamp_ntz"


def test_overlaps_match_pairwise_comparison(spark):
    interval_rows = generate_random_intervals()
    expected = Counter(
        (
            a[0],
            frozenset([a[1], b[1]]),
            (min(a[3], b[3]) - max(a[2], b[2])) // timedelta(microseconds=1),
        )
        for a, b in itertools.combinations(interval_rows, 2)
        if a[0] == b[0] and a[1] != b[1] and a[2] < b[3] and b[2] < a[3]
    )
    overlaps = intervals.find_overlaps(
        create_dataframe(spark, INTERVALS_SCHEMA, interval_rows), "key", "owner"
    ).collect()
    assert (
        Counter((key, frozenset([a, b]), micros) for key, a, b, micros in overlaps)
        == expected
    )


def test_interval_includes_start_and_excludes_stop(spark):
    interval_rows = generate_random_intervals()
    points = [
        (key, ts)
        for _, _, *endpoints in interval_rows[1::5]
        for ts in endpoints
        for key in (1, 3, None)
    ]
    points_df = create_dataframe(spark, "key int, at timestamp_ntz", points)
    with support.settings(spark, FIXED_SHUFFLE_PARTITIONS):
        counts_df = intervals.with_open_interval_count(
            points_df,
            "open",
            "at",
            create_dataframe(spark, INTERVALS_SCHEMA, interval_rows),
            "key",
        )
    expected = [
        (
            key,
            ts,
            sum(k == key and start <= ts < stop for k, _, start, stop in interval_rows),
        )
        for key, ts in points
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    successors = {node: node + 1 for node in range(130)} | {
        200: 201,
        201: 202,
        202: 200,
        203: 200,
        300: 301,
        301: 300,
    }
    successors |= {node: 64 for node in range(400, 450)}

    def traverse_chain(node):
        for hops in range(1, len(successors) + 1):
            node = successors[node]
            if node not in successors:
                return node, hops
        return None, None

    chains_df = graphs.resolve_chains(
        create_dataframe(
            spark, "node bigint, successor bigint", list(successors.items())
        )
    )
    assert collect_sorted_rows(chains_df) == [
        (node, successors[node], *traverse_chain(node)) for node in sorted(successors)
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, leaf) for leaf in range(1001, 1100)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ] + [(5, 5), (9000, 9000)]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        expected = [group for group in expected if not group & edge] + [
            edge.union(*(g for g in expected if g & edge))
        ]

    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        graphs.connected_components(
            create_dataframe(spark, "a bigint, b bigint", edges)
        )
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_small_graph_iterations_do_not_write_one_file_per_shuffle_partition(
    spark, monkeypatch
):
    original_materialize = graphs.materialize_measured
    file_counts = []
    parallelism = spark.sparkContext.defaultParallelism

    def materialize_spy(*args, **kwargs):
        materialized_df, metrics = original_materialize(*args, **kwargs)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df, metrics

    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)
    edges_df = (
        spark.range(2000).filter("id % 4 < 3").selectExpr("id AS a", "id + 1 AS b")
    )
    with support.settings(
        spark,
        {
            **FIXED_SHUFFLE_PARTITIONS,
            "spark.sql.shuffle.partitions": str(8 * parallelism),
        },
    ):
        components_df = (
            graphs.connected_components(edges_df)
            .groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
        )
        assert collect_sorted_rows(components_df.drop("component")) == [
            (list(range(n, n + 4)),) for n in range(0, 2000, 4)
        ]
    assert max(file_counts) == parallelism


@pytest.mark.parametrize("n_ids", [4000, 16_000])
def test_find_orphans_keeps_partition_size_bounded(
    spark, as_if_large, monkeypatch, n_ids
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    ids_df = spark.range(n_ids)
    child_tables = {"spread": ids_df, "crowded": ids_df.selectExpr("nullif(id % 3, 2)")}
    orphans_df = constraints.find_orphans(child_tables, ids_df.filter("id % 10 = 0"))
    assert collect_sorted_rows(orphans_df) == [("crowded", 1, n_ids // 3)] + [
        ("spread", n, 1) for n in range(n_ids) if n % 10
    ]
    assert max(orphans_df.rdd.glom().map(len).collect()) <= 1000


def test_pages_are_filled_in_order(spark, as_if_large):
    df = spark.range(3500).withColumn("key", F.col("id") < 2500)
    paged_df = pages.with_page_number(df, "page", ["key"], ["id"], 1000)
    assert collect_sorted_rows(paged_df, "id", "page") == [
        (n, n // 1000 + 1 if n < 2500 else 1) for n in range(3500)
    ]
