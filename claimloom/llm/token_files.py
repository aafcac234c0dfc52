"""Read and write a tokenized corpus as compressed binary files, sorted by ascending document ID.

Each task writes one file as a series of segments of a few million tokens. A segment holds whole documents and stores
the document count, null ID count, document IDs and lengths, and the tokens encoded with `rans`. Each segment has its
own frequency table, so the corpus is tokenized once and never stored uncompressed. The Parquet table `index`, which
is written last, records the location, checksum, ID range and first token offset of each segment. An index row is
enough to decode a segment, so segments are read in parallel.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import rans
from claimloom.llm.arrays import as_binary, lengths_to_offsets, slices
from claimloom.llm.tasks import Batches, map_batches, map_records, sanitize_text
from claimloom.llm.tokens import Encoder, broadcast_encoder
from claimloom.operators.running import with_running_total
from claimloom.plans.lineage import materialize
from claimloom.plans.sizing import get_shuffle_partitions
from claimloom.sources import folders, task_files

SEGMENT_TOKENS = 2**21

# Rows with duplicate or null IDs are range partitioned by a text prefix of this length, which preserves their order.
_DIVIDING_CHARS = 32
_COUNTS = struct.Struct("<II")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])
_SEGMENT_SCHEMA = "file string, offset bigint, size bigint, checksum bigint, first_id bigint, last_id bigint, n_tokens bigint"


def write_token_files(
    df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token IDs to the new folder `path`.

    A null or empty text is stored as just `end_id`, and long texts are not truncated. Rows with a null ID sort first.
    Rows with duplicate IDs are all stored, ordered by text. Other columns are ignored, and empty input
    produces an empty index.
    """
    spark = df.sparkSession
    folder = task_files.create_output_folder(spark, path)
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Batches) -> Iterator[tuple]:
        file_name = task_files.get_part_file_name("rans")
        with task_files.publishing(folder, file_name) as stream:
            for doc_ids, lengths, token_ids in _iter_segments(
                encoder.value, batches, segment_tokens
            ):
                data, offset = _pack_segment(doc_ids, lengths, token_ids), stream.tell()
                stream.write(data)
                yield file_name, offset, len(data), zlib.crc32(data), *pc.min_max(
                    doc_ids
                ).as_py().values(), len(token_ids)

    texts_df = df.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    partitioned_df = texts_df.repartitionByRange(
        "doc_id", F.substring("text", 1, _DIVIDING_CHARS)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    segments_df = materialize(
        map_records(sorted_df, write_partition, _SEGMENT_SCHEMA), "segments"
    )
    index_df = with_running_total(
        segments_df, "stop", F.col("n_tokens"), [], ["file", "offset"], [F.col("file")]
    )
    index_df.select(
        *segments_df.columns, (F.col("stop") - F.col("n_tokens")).alias("start")
    ).write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset `start`, `n_tokens` and token `ids`.

    If `id_range` is set, only documents in that inclusive range are returned, and only the blocks that contain them
    are decoded. A corrupt file fails the job with `rans.CorruptDataError`.
    """
    folder = folders.uri(spark, path)
    index_df = spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint").parquet(
        f"{path}/index"
    )
    if id_range:
        index_df = index_df.filter(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )

    def read_segments(batches: Batches) -> Batches:
        for batch in batches:
            for segment in batch.to_pylist():
                with task_files.open_file(f"{folder}/{segment['file']}") as stream:
                    data = stream.read_at(segment["size"], segment["offset"])
                if zlib.crc32(data) != segment["checksum"]:
                    raise rans.CorruptDataError(
                        f"{segment['file']} is damaged after byte {segment['offset']}."
                    )
                yield _unpack_segment(data, segment["start"], id_range)

    partitioned_df = index_df.repartition(
        get_shuffle_partitions(spark), "file", "offset"
    )
    return map_batches(
        partitioned_df,
        read_segments,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _iter_segments(
    encoder: Encoder, batches: Batches, min_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each segment's document IDs, lengths and token IDs. Only the last may have fewer than `min_tokens`."""
    doc_ids, lengths, token_ids = [], [], []
    for batch_doc_ids, batch_token_ids, offsets in encoder.encode_batches(batches):
        for row_slice in slices(np.diff(offsets), min_tokens):
            doc_ids.append(batch_doc_ids[row_slice])
            lengths.append(np.diff(offsets)[row_slice])
            token_ids.append(
                batch_token_ids[offsets[row_slice.start] : offsets[row_slice.stop]]
            )
            if sum(map(len, token_ids)) >= min_tokens:
                yield pa.concat_arrays(doc_ids), np.concatenate(
                    lengths
                ), np.concatenate(token_ids)
                doc_ids, lengths, token_ids = [], [], []
    if token_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(
            token_ids
        )


def _pack_segment(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["n_tokens"] = (
        doc_ids.fill_null(0).to_numpy(),
        lengths,
    )
    return (
        _COUNTS.pack(len(doc_ids), doc_ids.null_count)
        + documents.tobytes()
        + rans.encode(token_ids)
    )


def _unpack_segment(
    data: bytes, base_offset: int, id_range: tuple[int, int] | None
) -> pa.RecordBatch:
    n_documents, n_null_ids = _COUNTS.unpack_from(data)
    documents = np.frombuffer(data, _DOCUMENT_DTYPE, n_documents, _COUNTS.size)
    start, stop = 0, n_documents
    if id_range:
        start = n_null_ids + np.searchsorted(
            documents["doc_id"][n_null_ids:], id_range[0], "left"
        )
        stop = max(
            start,
            n_null_ids
            + np.searchsorted(documents["doc_id"][n_null_ids:], id_range[1], "right"),
        )
    offsets = lengths_to_offsets(documents["n_tokens"])[start : stop + 1]
    token_ids = rans.decode(
        memoryview(data)[_COUNTS.size + documents.nbytes :],
        int(offsets[0]),
        int(offsets[-1]),
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"][start:stop].copy(),
                mask=np.arange(start, stop) < n_null_ids,
            ),
            "start": base_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": as_binary(token_ids, offsets - offsets[0]),
        }
    )
