"""Corpus preparation stages. Each takes a SparkSession, the current documents, and the folder of the other tables.

Filter stages return the retained documents with all columns unchanged, regardless of column names. Null text is
treated as empty, texts are evaluated without truncation, and empty input produces empty output.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import packing, quality
from claimloom.llm.decontamination import find_benchmark_passages
from claimloom.llm.exact_dedup import mark_exact_duplicates
from claimloom.llm.near_dedup import find_near_duplicate_groups
from claimloom.llm.tasks import unpack_row
from claimloom.llm.tokens import default_tokenizer_file
from claimloom.operators.joins import join_lookup
from claimloom.plans.lineage import (
    materialize,
    materialize_measured,
    create_scratch_folder,
    scratch_scope,
)
from claimloom.sources import folders
from claimloom.sources.tables import TableFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

PACKING_END_ID = 1


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting the high-quality documents in `labels`.

    Empty texts are dropped. Rows that share an ID are kept if any of them is sampled. Rows with a null ID are kept.
    """
    sampling_df = sample_by_quality(docs, TableFolder(spark, data_dir)["labels"])
    rejected_df = (
        sampling_df.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
        .filter(~F.col("kept"))
    )
    return _restore_passthrough_columns(
        join_lookup(
            _pack_passthrough_columns(docs),
            materialize(rejected_df, "rejected"),
            "doc_id",
            "left_anti",
        )
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping one row with the highest ID. Null IDs rank lowest."""
    return _restore_passthrough_columns(
        mark_exact_duplicates(_pack_passthrough_columns(docs)).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group (five-word shingles, 0.8 similarity threshold).

    If that row is duplicated, one copy is kept. Rows with a null ID or no words belong to no group and are kept.
    """
    duplicate_ids_df, metrics = materialize_measured(
        find_near_duplicate_groups(docs)
        .groupBy("doc_id")
        .agg(F.count_if("kept").alias("kept_rows"))
        .filter(F.col("doc_id").isNotNull() & (F.col("kept_rows") != 1)),
        "near-copies",
        repeated=F.count_if(F.col("kept_rows") > 1),
    )
    deduplicated_df = join_lookup(
        _pack_passthrough_columns(docs), duplicate_ids_df, "doc_id", "left_anti"
    )
    if metrics["repeated"]:
        duplicate_rows_df = join_lookup(
            _pack_passthrough_columns(docs),
            duplicate_ids_df.filter(F.col("kept_rows") > 1),
            "doc_id",
            "left_semi",
        )
        deduplicated_df = deduplicated_df.unionByName(
            duplicate_rows_df.dropDuplicates(["doc_id", "text"])
        )
    return _restore_passthrough_columns(deduplicated_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Each row is evaluated on its text alone."""
    matches_df = find_benchmark_passages(
        _pack_passthrough_columns(docs), TableFolder(spark, data_dir)["benchmark"]
    )
    return _restore_passthrough_columns(matches_df.filter(F.size("matches") == 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into training sequences and return each chunk with its token `ids` and position.

    An empty text yields one chunk containing only the end token. Duplicate rows and rows with a null ID are packed too.
    """
    return packing.pack_best_fit(
        packing.tokenize_and_chunk(docs, default_tokenizer_file(), PACKING_END_ID)
    )


def sample_by_quality(
    docs: DataFrame, labels_df: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample `size` documents, targeting those with `quality` label 1. Defaults to the number that resemble them."""
    quality_flags_df = labels_df.select(
        "doc_id", (F.col("quality") == 1).alias("is_good")
    )
    weights_df = quality.compute_importance_weights(
        docs, quality.fit_importance_model(docs, quality_flags_df.filter("is_good"))
    )
    return quality.gumbel_top_k(
        weights_df,
        (
            quality.calibrate_sample_size(weights_df, quality_flags_df)
            if size is None
            else size
        ),
        seed,
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
) -> DataFrame:
    """Run the stages on `documents`, checkpointing each to Parquet, and return the final result.

    Each stage writes to its own folder under `output`, or in scratch space by default. Rerunning with the same `output`
    resumes after the last completed stage. A stage's intermediate tables are deleted when it ends.
    """
    output = output or create_scratch_folder(spark, "pipeline")
    docs = TableFolder(spark, data_dir)["documents"]
    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{output}/{stage_number}-{name}"
        if not folders.exists(spark, f"{stage_dir}/_FINISHED"):
            attempt_id = uuid.uuid4().hex
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            folders.create_file_atomically(
                spark, f"{stage_dir}/_FINISHED", attempt_id.encode()
            )
        docs = spark.read.parquet(
            f"{stage_dir}/{folders.read_text(spark, f'{stage_dir}/_FINISHED')}"
        )
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a `row` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _restore_passthrough_columns(docs: DataFrame) -> DataFrame:
    return unpack_row(docs, text=F.col("text"))
