"""Entry points that run each corpus operator on a folder of `documents`, `labels`, `benchmark` and `pages` tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import captures, packing, sharding, stages, token_files, warc
from claimloom.llm.decontamination import MatchRule, find_benchmark_passages
from claimloom.llm.exact_dedup import mark_exact_duplicates
from claimloom.llm.html_extraction import extract_main_text
from claimloom.llm.near_dedup import find_near_duplicate_groups
from claimloom.llm.tokens import default_tokenizer_file
from claimloom.plans.lineage import materialize, create_scratch_folder
from claimloom.plans.run import PERIOD_END
from claimloom.sources.tables import TableFolder


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the size of its exact-duplicate group and the ID of the document to keep."""
    marked_df = mark_exact_duplicates(_read_document_texts(spark, data_dir))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    similarity: float = 0.85,
) -> DataFrame:
    """Return, for each document, the lowest ID in its connected component of near-duplicates."""
    return find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words, similarity
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = stages.PACKING_END_ID,
    sequence_tokens: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk.

    If `output` is set, also write the sequences to a new `sequences` folder under it.
    """
    documents_df = _read_document_texts(spark, data_dir)
    chunks_df = packing.tokenize_and_chunk(
        documents_df,
        tokenizer_file or default_tokenizer_file(),
        end_id,
        sequence_tokens,
    )
    chunks_df = chunks_df.withColumn("ids_crc32", F.crc32("ids"))
    packed_df = packing.pack_best_fit(
        chunks_df if output else chunks_df.drop("ids"), sequence_tokens
    )
    if output:
        packed_df = materialize(packed_df, "placed")
        packing.assemble_sequences(packed_df).write.parquet(f"{output}/sequences")
    return packed_df.drop("ids")


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = PERIOD_END,
) -> DataFrame:
    """Write all pages as WARC files, read them back, and return a summary of each capture."""
    path = _resolve_output_path(spark, output, "archives")
    warc.write_warc(TableFolder(spark, data_dir)["pages"], path, run_time)
    is_metadata = F.col("record_type") == "metadata"
    payload = F.struct(
        F.length("payload").cast("bigint").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    validated_type = F.when(F.col("error").isNull(), F.col("record_type")).otherwise(
        F.raise_error(F.col("error"))
    )
    records_df = warc.read_warc(spark, path).select(
        "record_id",
        validated_type.alias("record_type"),
        "concurrent_to",
        "refers_to",
        F.when(F.col("record_type") == "response", payload).alias("payload"),
        F.when(
            is_metadata, warc.extract_field(F.col("payload"), "page-id").cast("bigint")
        ).alias("page_id"),
    )
    pages_df = captures.assemble_captures(records_df).select(
        "capture_id", "response", F.get("metadata.page_id", 0).alias("page_id")
    )
    resolved_payload = F.coalesce("response.payload", "original.response.payload")
    return captures.with_originals(pages_df).select(
        "page_id",
        resolved_payload["bytes"].alias("payload_bytes"),
        resolved_payload["digest"].alias("payload_digest"),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(TableFolder(spark, data_dir)["pages"])
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def contaminated_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    passage_chars: int = MatchRule.passage_chars,
    error_rate: float = MatchRule.error_rate,
) -> DataFrame:
    """Return, for each document, a contamination flag and the locations of any benchmark passages."""
    benchmark_df = TableFolder(spark, data_dir)["benchmark"]
    matches_df = find_benchmark_passages(
        _read_document_texts(spark, data_dir),
        benchmark_df,
        MatchRule(passage_chars, error_rate),
    )
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as compressed token files, read them back, and return a summary of each document."""
    path = _resolve_output_path(spark, output, "tokens")
    token_files.write_token_files(
        _read_document_texts(spark, data_dir),
        path,
        tokenizer_file or default_tokenizer_file(),
        end_id,
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    n_shards: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Write all documents in random order to shards of equal row counts, and read back each one's shard and slot."""
    sharded_df = sharding.shuffle_into_shards(
        TableFolder(spark, data_dir)["documents"], n_shards, seed
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(
        sharded_df, _resolve_output_path(spark, output, "shards")
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_sample(
    spark: SparkSession, data_dir: str, *, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting those labelled high quality."""
    return stages.sample_by_quality(
        _read_document_texts(spark, data_dir),
        TableFolder(spark, data_dir)["labels"],
        size,
        seed,
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["documents"].select("doc_id", "text")


def _resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output or create_scratch_folder(spark, name)}/{name}"
