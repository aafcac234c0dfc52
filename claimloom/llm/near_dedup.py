"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures, verified on the full shingle sets.

Documents with identical shingle sets are deduplicated first. The join then groups documents that are transitively
connected by close signatures into a candidate *cluster*, shuffling only signatures and keys. Finally, the texts are
joined to each cluster, and pairs with close signatures are linked if their exact Jaccard similarity meets the
threshold.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from claimloom.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from claimloom.llm.linkage import PairPredicate, connect_within_groups
from claimloom.llm.minhash import SYMBOL_DTYPE, MultiIndex, build_shingle_sets
from claimloom.llm.tasks import Batches, map_batches, sanitize_text, slice_text_batches
from claimloom.operators.joins import join_lookup, with_salt_bucket_counts
from claimloom.plans.lineage import materialize, materialize_measured

TILE_BYTES = 2**21

# Signatures are small and the work per tile is quadratic, so signature tiles are smaller by this factor.
_SIGNATURE_TILE_DIVISOR = 8


def find_near_duplicate_groups(
    rows: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    index: MultiIndex | None = None,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the lowest id in its component) and `kept` flag.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets is greater than or equal to
    `similarity`. Every pair within the radius of `index` is considered, and group sizes are not capped.
    A null or empty text has no shingles and is never linked. A row with a null id is never linked either; it is kept
    and has a null component. Duplicate rows get the same result, and an id with several texts gets the links of all
    of them. Other columns are ignored, and empty input yields an empty result.
    """
    index = index or MultiIndex(similarity)
    texts = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    sketches = materialize(_compute_signatures(texts, shingle_words, index), "sketches")
    distinct_sets = materialize(
        sketches.filter(F.col("set_digest").isNotNull())
        .groupBy("set_digest", "signature")
        .agg(
            F.min("id").alias("id"),
            F.min_by("size", "id").alias("size"),
            F.count("*").alias("copies"),
        ),
        "distinct-sets",
    )
    clusters = find_hamming_clusters(
        distinct_sets, index, tile_bytes // _SIGNATURE_TILE_DIVISOR
    )
    make_predicate = partial(
        _make_jaccard_predicate,
        index,
        shingle_words,
        Fraction(similarity).limit_denominator(10**6),
    )
    components = connect_within_groups(
        _with_texts(clusters, distinct_sets, texts, tile_bytes),
        make_predicate,
        tile_bytes,
    )

    canonical_ids = materialize(
        distinct_sets.filter(F.col("copies") > 1).select(
            "set_digest", F.col("id").alias("first")
        ),
        "firsts",
    )
    documents = materialize(
        join_lookup(sketches, canonical_ids, "set_digest", "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("first", "id").alias("id"),
        ),
        "documents",
    )
    component = F.coalesce("component", "id")
    return join_lookup(documents, components, "id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def find_hamming_clusters(
    signatures: DataFrame, index: MultiIndex, tile_bytes: int
) -> DataFrame:
    """Return `id` and `component` for rows within the Hamming radius of another. `signatures` must be materialized."""
    keys = with_salt_bucket_counts(index.keys(signatures), ["key"], "shards")
    n_shards = F.col("shards")
    signature_bytes = index.n_symbols * SYMBOL_DTYPE.itemsize
    bucket_window = Window.partitionBy("key", F.pmod(F.xxhash64("key", "id"), n_shards))
    # Near duplicates share most keys. Identify a bucket by a hash of its members so identical buckets form one group.
    group_id = F.when(
        n_shards == 1, F.bit_xor(F.xxhash64("id")).over(bucket_window)
    ).otherwise(F.col("key"))
    memberships = (
        keys.select(
            "id",
            "shards",
            group_id.alias("group"),
            F.count("*").over(bucket_window).alias("members"),
        )
        .filter((F.col("members") > 1) | (n_shards > 1))
        .select(
            "id",
            "group",
            (n_shards * F.ceil(F.col("members") * signature_bytes / tile_bytes)).alias(
                "tiles"
            ),
        )
        .repartition("id")
        .distinct()
    )
    members = memberships.join(
        signatures.select("id", "signature", F.lit(signature_bytes).alias("size")), "id"
    )
    return connect_within_groups(
        materialize(members, "buckets"),
        partial(_make_hamming_predicate, index),
        tile_bytes,
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    def compute_sketches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            is_excluded = (sizes == 0) | batch["id"].is_null().to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_shingles": sizes,
                    "set_digest": pa.array(
                        [xxh3_128_digest(shingles) for shingles in sets],
                        pa.binary(),
                        mask=is_excluded,
                    ),
                    "signature": as_binary(
                        index.sign(sets), np.arange(len(sets) + 1) * index.n_symbols
                    ),
                }
            )

    return map_batches(
        texts,
        compute_sketches,
        "id bigint, size bigint, n_shingles bigint, set_digest binary, signature binary",
    )


def _with_texts(
    clusters: DataFrame, distinct_sets: DataFrame, texts: DataFrame, tile_bytes: int
) -> DataFrame:
    """Join each cluster member to its `signature` and `text`, using the cluster id as its `group`."""
    members = join_lookup(distinct_sets, clusters, "id", "inner").select(
        F.col("component").alias("group"),
        "id",
        "signature",
        (F.col("size") + F.length("signature")).alias("size"),
    )
    groups, group_metrics = materialize_measured(
        members.groupBy("group").agg(
            F.ceil(F.sum("size") / tile_bytes).alias("tiles"),
            F.count("*").alias("rows"),
        ),
        "tiles",
        rows=F.zeroifnull(F.sum("rows")),
    )
    clustered_texts = join_lookup(texts, clusters, "id", "left_semi")
    joined = join_lookup(members, groups.drop("rows"), "group", "inner").join(
        clustered_texts, "id"
    )
    result, join_metrics = materialize_measured(joined, "clusters", rows=F.count("*"))
    # Deduplicate to avoid skew: all copies of a row would hash to the same tile, however many there are.
    return (
        result
        if join_metrics["rows"] == group_metrics["rows"]
        else materialize(result.distinct(), "clusters")
    )


def _make_hamming_predicate(index: MultiIndex, members: pa.Table) -> PairPredicate:
    symbols = (
        flatten_bytes(members["signature"].combine_chunks())[0]
        .view(SYMBOL_DTYPE)
        .reshape(-1, index.n_symbols)
    )
    return lambda left, right: index.are_close(
        symbols.take(left, axis=0), symbols.take(right, axis=0)
    )


def _make_jaccard_predicate(
    index: MultiIndex, shingle_words: int, similarity: Fraction, members: pa.Table
) -> PairPredicate:
    are_close = _make_hamming_predicate(index, members)
    sets = build_shingle_sets(members["text"].combine_chunks(), shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)[:-1]
    # Each tile's shingles get separate dictionary codes, so a single mask can hold the left sets of all tiles.
    encoded = pc.dictionary_encode(
        np.concatenate(sets).view(np.int64)
        ^ np.repeat(members["tile"].to_numpy(), sizes)
    )
    shingle_codes = encoded.indices.to_numpy()

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = are_close(left, right)
        left, right = left[is_match], right[is_match]
        if len(left):
            in_left_set = np.zeros(len(encoded.dictionary), bool)
            probes = np.unique(left)
            in_left_set[shingle_codes[concat_ranges(starts[probes], sizes[probes])]] = (
                True
            )
            is_shared = in_left_set[
                shingle_codes[concat_ranges(starts[right], sizes[right])]
            ]
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            union_sizes = sizes[left] + sizes[right] - intersection_sizes
            is_match[is_match] = (
                similarity.denominator * intersection_sizes
                >= similarity.numerator * union_sizes
            )
        return is_match

    return are_similar
