"""Tests for importance resampling: model weights, the sampling distribution and held-out accuracy."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from claimloom.llm.quality import (
    calibrate_sample_size,
    fit_importance_model,
    gumbel_top_k,
    compute_importance_weights,
)
from claimloom.llm.stages import sample_by_quality
from claimloom.sources.tables import TableFolder
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import create_dataframe, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_weights_match_reference_implementation(spark):
    rows = [
        (1, "the cat sat, the end."),
        (2, "the cat"),
        (3, "BUY!! BUY!! now now now"),
        (4, "é cat\nsat"),
        (5, "the"),
    ]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + ["stutter" if a == b else (a, b) for a, b in pairwise(tokens)]

    raw_counts, target_counts = (
        Counter(ngram for _, text in corpus for ngram in extract_ngrams(text))
        for corpus in (rows, rows[:2])
    )
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 1)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
        )
        for ngram in raw_counts
    }
    expected = [
        256 * sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for _, text in rows
    ]
    targets_df = create_dataframe(
        spark, "doc_id bigint", [(1,), (2,), (2,), (None,), (99,)]
    )
    model = fit_importance_model(documents(spark, rows), targets_df, prior_count=1)
    assert [
        weight
        for _, weight in collect_sorted_rows(
            compute_importance_weights(documents(spark, rows), model)
        )
    ] == pytest.approx(expected)


def test_sampling_is_proportional_to_weights_and_independent_of_partitioning(spark):
    weights_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.log(F.col("id") % 3 + 1).alias("log_weight")
    )
    sample, repartitioned_sample, reseeded_sample = (
        collect_sorted_rows(
            gumbel_top_k(weights_df.repartition(n_partitions), 1800, seed).filter(
                "kept"
            ),
            "rank",
            "doc_id",
        )
        for n_partitions, seed in ((1, 0), (5, 0), (5, 1))
    )
    assert [rank for rank, _ in sample] == list(
        range(1, 1801)
    ) and sample == repartitioned_sample != reseeded_sample
    counts = Counter(doc_id % 3 for _, doc_id in sample)
    assert [counts[group] for group in range(3)] == pytest.approx(
        [300, 600, 900], abs=60
    )


def test_predicts_held_out_labels(spark, sample_tables):
    tables = TableFolder(spark, sample_tables)
    is_held_out = F.col("doc_id") % 2 == 0
    predictions_df = sample_by_quality(
        tables["documents"], tables["labels"].filter(~is_held_out)
    )
    held_out_df = predictions_df.join(tables["labels"].filter(is_held_out), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_max_targets_does_not_limit_raw_corpus_counts(spark):
    docs_df = documents(
        spark, [(n, "junk" if n == 999 else "fine") for n in range(1000)]
    )
    model = fit_importance_model(
        docs_df, docs_df.filter("doc_id < 900"), max_targets=100
    )
    weights = dict(collect_sorted_rows(compute_importance_weights(docs_df, model)))
    assert weights[0] > 0 > weights[999] > -1.5


@pytest.mark.parametrize("labels", [[], [(4, 1), (None, 0), (5, None), (4, 1)]])
def test_drops_only_tokenless_documents_when_label_class_is_missing(spark, labels):
    predictions_df = sample_by_quality(
        documents(spark, EDGE_CASE_ROWS), create_dataframe(spark, LABEL_SCHEMA, labels)
    )
    assert collect_sorted_rows(predictions_df, "rank") == [
        (n + 1,) for n in range(len(EDGE_CASE_ROWS))
    ]
    assert collect_sorted_rows(
        predictions_df.filter("NOT kept"), "doc_id", "log_weight"
    ) == [(n, -math.inf) for n in (1, 2, 3)]


def test_calibrated_sample_size_puts_cutoff_between_label_classes(spark):
    weights_df = create_dataframe(
        spark,
        "doc_id bigint, log_weight double",
        list(enumerate([-9.0, -4.1, -3.9, 1.0, 2.0])),
    )
    assert (
        calibrate_sample_size(
            weights_df,
            create_dataframe(
                spark, "doc_id bigint, is_good boolean", [(0, False), (3, True)]
            ),
        )
        == 3
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            sample_by_quality(
                documents(spark, []), create_dataframe(spark, LABEL_SCHEMA, [(1, 1)])
            )
        )
        == []
    )
