"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. Chunks are hash-partitioned into lanes (logical partitions) that are
packed independently, so the work scales to any number of tasks and the result does not depend on the task count.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import as_binary, concat_ranges
from claimloom.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    sanitize_text,
    unpack_row,
)
from claimloom.llm.tokens import broadcast_encoder
from claimloom.plans.lineage import materialize, materialize_measured
from claimloom.plans.sizing import get_shuffle_partitions

SEQUENCE_TOKENS = 4096

# A lane is considered skewed if it holds more than this multiple of its target chunk count.
_TOLERANCE = 4


def tokenize_and_chunk(
    df: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split the result into chunks of at most `capacity` tokens.

    Each chunk has its `doc_id`, its zero-based index `piece`, its token offset `start` within the document, its
    `length`, and its token `ids` as little-endian 32-bit integers. A null or empty text yields one chunk with only the
    EOS token. Null ids stay null, duplicate rows are chunked independently, and other columns are ignored.
    """
    encoder = broadcast_encoder(df.sparkSession, tokenizer_file, eos_token_id)

    def chunk_batches(batches: Batches) -> Batches:
        for doc_ids, token_ids, doc_offsets in encoder.value.encode_batches(batches):
            n_chunks = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(doc_ids)), n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": as_binary(token_ids, chunk_offsets),
                }
            )

    texts = df.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = 1024,
    chunks_per_lane: int = 8192,
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` within it to each chunk, identified by `doc_id`, `piece` and `length`.

    Each lane of about `chunks_per_lane` chunks uses one `BestFitPacker`. Chunks are packed in batches of
    `max_open_bins`, longest first within each batch, so that short chunks fill gaps while the bins are still open.
    Ties are broken by the hash of the id and chunk index. Duplicate rows are each packed, across several lanes if they
    would skew one, and a null length counts as 0. Other columns are shuffled with their chunk, so drop `ids` first if
    only the placement is needed. Empty input yields an empty result.
    """
    length = F.zeroifnull(F.col("length").cast("bigint"))
    keyed_chunks, metrics = materialize_measured(
        chunks.select(
            length.alias("length"),
            F.xxhash64(
                F.coalesce("doc_id", F.monotonically_increasing_id()), "piece", length
            ).alias("arrival"),
            F.struct("*").alias("row"),
        ),
        "pieces",
        pieces=F.count("*"),
        unfit=F.count_if(~F.col("length").between(0, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces do not fit a sequence of {capacity} tokens."
        )
    n_lanes = max(1, math.ceil(metrics["pieces"] / chunks_per_lane))

    def pack_lane(lane: pa.Table) -> pa.Table:
        hash_order = np.argsort(lane["arrival"].to_numpy())
        batch_ids = np.arange(lane.num_rows) // max_open_bins
        lane = lane.take(
            hash_order[np.lexsort((-lane["length"].to_numpy()[hash_order], batch_ids))]
        )
        packer = BestFitPacker(capacity, max_open_bins)
        bin_ids, offsets = np.array(
            [packer.place(length) for length in lane["length"].to_pylist()]
        ).T
        sequence_ids = bin_ids * n_lanes + lane["lane"][0].as_py()
        return lane.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    lanes = _assign_lanes(keyed_chunks, n_lanes, chunks_per_lane)
    lanes = lanes.repartitionById(
        min(n_lanes, get_shuffle_partitions(chunks.sparkSession)), "lane"
    )
    packed_chunks = map_groups(
        lanes, ["lane"], pack_lane, "sequence_id bigint, offset bigint"
    )
    return unpack_row(
        packed_chunks, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `offsets` for its attention mask."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _assign_lanes(chunks: DataFrame, n_lanes: int, chunks_per_lane: int) -> DataFrame:
    lane = F.pmod("arrival", F.lit(n_lanes)).cast("int")
    skewed_lanes = (
        chunks.groupBy(lane)
        .count()
        .filter(F.col("count") > _TOLERANCE * chunks_per_lane)
    )
    if n_lanes > _TOLERANCE and not skewed_lanes.isEmpty():
        # Only duplicate keys skew a lane. Salt them with unique row ids, and materialize to keep the ids stable.
        salted = chunks.withColumn(
            "arrival", F.xxhash64("arrival", F.monotonically_increasing_id())
        )
        chunks = materialize(salted, "numbered")
    return chunks.withColumn("lane", lane)


class BestFitPacker:
    """Online bin packer that puts each item in the tightest-fitting open bin, with at most `max_open_bins` open.

    Bit `n` of a bitmask is set when some open bin has exactly `n` free space, so the best bin is found with a shift
    and a lowest-set-bit lookup. When a new bin would exceed the limit, the fullest open bin is closed.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._open_bins = max_open_bins
        self._free_spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        free_space = self._least_free(length)
        if free_space is None:
            if self._n_open == self._open_bins:
                self._take(self._least_free(0))
            bin_id, free_space = self._n_made, self._capacity
            self._n_made += 1
        else:
            bin_id = self._take(free_space)
        if free_space > length:
            self._bins_with[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _least_free(self, min_space: int) -> int | None:
        fit_mask = self._free_spaces >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _take(self, free_space: int) -> int:
        if len(self._bins_with[free_space]) == 1:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return self._bins_with[free_space].pop()
