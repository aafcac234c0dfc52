"""Tests for the Hamming join and near-duplicate grouping, using all-pairs comparison as the reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import linkage, near_dedup
from claimloom.llm.minhash import SYMBOL_DTYPE, MultiIndex, build_shingle_sets
from claimloom.llm.near_dedup import find_hamming_clusters, find_near_duplicate_groups
from claimloom.plans.lineage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, generate_words
from tests.support import create_dataframe, collect_sorted_rows


def build_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def reference_connected_components(node_ids, edges):
    components = {node_id: {node_id} for node_id in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node_id: min(component) for node_id, component in components.items()}


def by_all_pairs(rows, width, threshold):
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            shingles, edges
        ).items()
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = generate_words(rng, 1)[0]
    return words


def build_adversarial_corpus():
    """Build a corpus of template variants (many near the threshold), a long edit chain, similar pairs and texts sharing a passage."""
    rng = random.Random(2)
    template, shared_passage, texts = (
        generate_words(rng, 120),
        generate_words(rng, 50),
        [generate_words(rng, 100)],
    )
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [apply_random_edits(rng, template, rng.randrange(6)) for _ in range(260)]
    for _ in range(120):
        texts += [
            original := generate_words(rng, 100),
            apply_random_edits(rng, original, rng.randrange(5)),
        ]
    texts += [
        shared_passage + generate_words(rng, rng.randrange(4, 60)) for _ in range(200)
    ]
    rng.shuffle(texts)
    return [(3 * i - 50, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("width, similarity", [(3, 0.85), (5, 0.8)])
def test_groups_match_all_pairs_reference(spark, width, similarity):
    rows = build_adversarial_corpus()
    result_df = find_near_duplicate_groups(documents(spark, rows), width, similarity)
    assert collect_sorted_rows(result_df) == by_all_pairs(rows, width, similarity)


def test_groups_exceeding_tile_size_stay_connected(spark, as_if_large):
    rows = build_adversarial_corpus()
    result_df = find_near_duplicate_groups(
        documents(spark, rows), 3, 0.85, tile_bytes=16_000
    )
    assert collect_sorted_rows(result_df) == by_all_pairs(rows, 3, 0.85)


def test_threshold_is_inclusive_and_ascii_case_and_whitespace_are_normalized(spark):
    base_words = [f"w{i}" for i in range(22)]
    texts = [
        base_words,
        base_words[:19],
        ["x", *base_words[:18]],
        ["É", "b"],
        ["é", "B"],
        ["é\x0b\x0cb "],
        ["b", "é"],
        ["é\xa0b"],
    ]
    result_df = find_near_duplicate_groups(
        documents(spark, list(enumerate(map(" ".join, texts)))), 3, 0.85
    )
    assert [
        component_id
        for _, component_id in collect_sorted_rows(result_df, "doc_id", "component_id")
    ] == [0, 0, 0, 3, 4, 4, 6, 7]


def test_handles_edge_case_rows(spark):
    large_text = EDGE_CASE_ROWS[4][1]
    rows = [
        *EDGE_CASE_ROWS,
        (8, large_text[:-40] + " another ending"),
        (9, large_text[: len(large_text) // 2]),
        (10, "a row without an id"),
    ]
    expected = by_all_pairs([row for row in rows if row[0] is not None], 5, 0.8) + [
        (6, 1, 6, True)
    ]
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows))) == [
        *sorted(expected),
        (None, 1, None, True),
    ]


def test_repeated_rows_are_deduplicated_before_tiling(spark, monkeypatch):
    def spy_connect_within_groups(members_df, *args):
        member_counts.append(members_df.count())
        return linkage.connect_within_groups(members_df, *args)

    member_counts = []
    rows = [(2, prose(1, 100))] * 500 + [(1, prose(1, 99))]
    monkeypatch.setattr(near_dedup, "connect_within_groups", spy_connect_within_groups)
    assert (
        collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows)))
        == [(1, 95, 1, True)] + [(2, 96, 1, False)] * 500
    )
    assert member_counts[-1] == 2


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize("bits, chunk_errors", [(16, 0), (16, 1), (4, 2), (1, 1)])
def test_hamming_join_finds_all_pairs_within_radius_with_worst_case_mismatches(
    spark, bits, chunk_errors
):
    index = MultiIndex(0.9, bits=bits, chunk_errors=chunk_errors)
    rng = np.random.default_rng(3)
    signatures = []
    for distance in [index.radius, index.radius + 1] * 20:
        original = rng.integers(0, 2**bits, index.n_symbols, dtype=SYMBOL_DTYPE)
        # Worst case: distribute mismatches round-robin so that every chunk gets as many as possible.
        shuffled_chunks = map(rng.permutation, index.chunks)
        flip_order = sorted(
            (rank, rng.random(), pos)
            for chunk in shuffled_chunks
            for rank, pos in enumerate(chunk)
        )
        perturbed = original.copy()
        perturbed[[pos for *_, pos in flip_order[:distance]]] ^= 1
        signatures += [original, perturbed]
    signatures_df = create_dataframe(
        spark,
        "id bigint, signature binary",
        [(i, signature.tobytes()) for i, signature in enumerate(signatures)],
    )
    clusters_df = find_hamming_clusters(
        materialize(signatures_df, "signed"), index, 2**16
    )
    assert collect_sorted_rows(clusters_df) == [
        (i, i - i % 2) for i in range(80) if i % 4 < 2
    ]


def test_signatures_estimate_similarity_without_bias():
    rng, index = random.Random(4), MultiIndex(0.8)
    texts = [
        " ".join(part)
        for _ in range(500)
        for words in [generate_words(rng, 100)]
        for part in (words[:90], words[10:])
    ]
    signatures = index.sign(build_shingle_sets(pa.array(texts), 1))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (
        distances.mean() == pytest.approx(0.2 * index.n_symbols, rel=0.04)
        and distances.max() <= index.radius
    )
    assert distances.var() == pytest.approx(0.16 * index.n_symbols, rel=0.25)


def test_rejects_index_that_would_match_all_pairs():
    with pytest.raises(ValueError, match="too short"):
        MultiIndex(0.1, n_symbols=16)


@pytest.mark.parametrize("links_per_task", [0, 10**6])
def test_components_are_independent_of_links_per_task(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(linkage, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(-50, 250), 2)) for _ in range(170)]
    expected = reference_connected_components(
        {node_id for edge in edges for node_id in edge}, edges
    )
    assert collect_sorted_rows(
        linkage.assign_component_ids(
            create_dataframe(spark, "a bigint, b bigint", edges)
        )
    ) == sorted(expected.items())


def test_small_graph_is_contracted_per_partition_before_merging(spark, monkeypatch):
    original_connected_components = linkage.connected_components
    partition_sizes = []

    def spy_connected_components(contracted_edges_df):
        partition_sizes.append(contracted_edges_df.rdd.glom().map(len).collect())
        return original_connected_components(contracted_edges_df)

    monkeypatch.setattr(linkage, "connected_components", spy_connected_components)
    edges_df = spark.range(0, 40, 1, 2).selectExpr(
        "id AS a", "explode(array(id + 1, id + 2)) AS b"
    )
    assert collect_sorted_rows(linkage.assign_component_ids(edges_df)) == [
        (node_id, 0) for node_id in range(42)
    ]
    assert partition_sizes == [[21, 21]]
