"""Document selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on target documents known to be high quality,
and one on the full raw corpus. A document's log weight is its log likelihood under the target model minus that under
the raw model. Adding Gumbel noise and taking the top k samples k documents without replacement, in proportion to
their weights.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    as_binary,
    chain,
    flatten_bytes,
    hash_strings,
    offsets_to_parent_indices,
)
from claimloom.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    sanitize_text,
    slice_text_batches,
)
from claimloom.operators.running import with_balanced_slices, number_rows
from claimloom.plans.lineage import materialize, materialize_measured

FEATURE_BITS = 18
MAX_TARGETS = 500_000

# Log weights are normalized to this many features so that they do not depend on text length.
_STANDARD_FEATURES = 256
_SPACE, _WORD, _MARK = range(3)
# Non-ASCII bytes are treated as word characters.
_BYTE_CLASSES = np.array(
    [
        (
            _WORD
            if code > 127 or chr(code).isalnum()
            else _SPACE if chr(code).isspace() else _MARK
        )
        for code in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ImportanceModel:
    """The target-to-raw log probability ratio of each hashed feature. The feature count must be a power of two."""

    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> pa.Array:
        """Return the log importance weight of each text."""
        features, doc_indices = hash_ngrams(texts, len(self.log_ratios))
        counts = np.bincount(doc_indices, minlength=len(texts))
        means = np.bincount(
            doc_indices, self.log_ratios[features], len(texts)
        ) / np.maximum(counts, 1)
        return pa.array(np.where(counts > 0, _STANDARD_FEATURES * means, -np.inf))


def hash_ngrams(texts: pa.Array, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature index and source text index of every unigram and bigram.

    A token is a run of alphanumeric characters or of punctuation. Case is preserved because all-caps text is a strong
    quality signal.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_start = np.append(True, byte_classes[1:] != byte_classes[:-1])[: len(data)]
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    is_token = byte_classes[starts] != _SPACE
    tokens = hash_strings(
        as_binary(data, np.append(starts, len(data))).filter(is_token)
    )
    doc_indices = offsets_to_parent_indices(np.searchsorted(starts[is_token], offsets))

    # All bigrams of two identical tokens share one feature, so repetition is detected regardless of the word.
    bigrams = np.where(
        tokens[:-1] == tokens[1:], np.uint64(0), chain(tokens[:-1], tokens[1:])
    )
    is_same_doc = doc_indices[:-1] == doc_indices[1:]
    features = np.concatenate([tokens, bigrams[is_same_doc]]).view(np.int64) & (
        n_features - 1
    )
    return features, np.concatenate([doc_indices, doc_indices[1:][is_same_doc]])


def fit_importance_model(
    df: DataFrame,
    targets: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    feature_bits: int = FEATURE_BITS,
    max_targets: int = MAX_TARGETS,
    prior_count: float = 30.0,
) -> ImportanceModel:
    """Fit the raw model on all of `df` and the target model on rows whose id is in `targets`, in a single pass.

    If there are more than `max_targets` ids, about that many are sampled by hash to bound the broadcast size. The
    target model is smoothed towards the raw model by adding `prior_count` to each feature's observed and expected
    counts, so rare features have little effect. Null and duplicate target ids are dropped. With no target text, all
    weights are equal.
    """
    n_features = 1 << feature_bits
    target_ids = (
        targets.select(F.col(id_column).alias("id"), F.lit(True).alias("is_target"))
        .dropna()
        .distinct()
    )
    target_ids, metrics = materialize_measured(target_ids, "targets", ids=F.count("*"))
    sampled_ids = target_ids.filter(
        F.pmod(F.xxhash64("id"), F.lit(max(metrics["ids"], 1))) < max_targets
    )
    texts = df.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_ids), "id", "left").select(
        "text", F.isnotnull("is_target").alias("is_target")
    )

    def count_features(batches: Batches) -> Batches:
        counts = np.zeros((n_features, 2), np.int64)
        for batch in slice_text_batches(batches):
            features, doc_indices = hash_ngrams(batch["text"], n_features)
            np.add.at(
                counts.reshape(-1),
                2 * features
                + batch["is_target"].to_numpy(zero_copy_only=False)[doc_indices],
                1,
            )
        seen = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {
                "feature": seen,
                "raw": counts[seen].sum(axis=1),
                "target": counts[seen, 1],
            }
        )

    partial_counts = map_batches(
        labelled, count_features, "feature bigint, raw bigint, target bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    feature_indices, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(n_features)
    log_ratios[feature_indices] = np.log(
        (target_counts + prior_count) / (expected_counts + prior_count)
    )
    return ImportanceModel(log_ratios)


def compute_importance_weights(
    df: DataFrame,
    model: ImportanceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a materialized DataFrame with the `doc_id` and `log_weight` of every row.

    Texts are scored in full. A text that is null or has no tokens gets negative infinity, so it is sampled last.
    Null ids stay null, duplicate rows are each scored, and other columns are ignored. Empty input yields an empty
    result.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    log_weight = apply_text_udf(
        df.sparkSession,
        lambda texts: broadcast_model.value.log_weights(texts),
        "double",
        sanitize_text(text_column),
    )
    return materialize(
        df.select(F.col(id_column).alias("doc_id"), log_weight.alias("log_weight")),
        "weights",
    )


def calibrate_sample_size(weights: DataFrame, labels: DataFrame) -> int:
    """Return the number of rows to sample: those meeting a weight threshold calibrated on `labels` (`doc_id`, `is_good`).

    The threshold is midway between the 5th percentile of the good weights and the 95th percentile of the bad ones.
    If either class is missing, or the good median does not exceed the bad median, count all rows that have tokens.
    """
    scored = weights.filter(F.col("log_weight") > -math.inf)
    quantiles = F.percentile_approx("log_weight", [0.05, 0.5, 0.95])
    by_label = dict(
        scored.join(labels.dropna().distinct(), "doc_id")
        .groupBy("is_good")
        .agg(quantiles)
        .collect()
    )
    if len(by_label) < 2 or by_label[True][1] <= by_label[False][1]:
        return scored.count()
    return scored.filter(
        F.col("log_weight") >= (by_label[True][0] + by_label[False][2]) / 2
    ).count()


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each row's 1-based `rank` in a weighted sample without replacement, and flag the top `k` as `kept`.

    The noise is derived from `seed` and the row, so the sample does not depend on partitioning. Ties go to the lower
    id, and duplicate rows get consecutive ranks. Ranking uses a distributed sort, so `k` can be arbitrarily large.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "log_weight"), 12) + 0.5
    ) / 2**52
    order_by = ["negated_key", "doc_id"]
    keyed = weights.select(
        "doc_id",
        "log_weight",
        (F.log(-F.log(uniform)) - F.col("log_weight")).alias(order_by[0]),
    )
    ranked = number_rows(
        with_balanced_slices(keyed, order_by), "rank", [], order_by, [F.col("slice")]
    )
    return ranked.select(
        "doc_id", "log_weight", "rank", (F.col("rank") <= k).alias("kept")
    )
