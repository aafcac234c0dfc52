"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality", stages.keep_good_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`. Set `output_dir` to save stage results so a run can resume."""
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)
