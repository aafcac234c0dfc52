"""Resolve the links from negated claims to their replacements, as recorded in the batch worklist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.graphs import connected_components, resolve_chains


def get_successors(worklist_df: DataFrame) -> DataFrame:
    """Return the latest `successor_id`, by `work_id`, for each replaced `claim_id`."""
    return (
        _get_replacement_edges(worklist_df)
        .groupBy("claim_id")
        .agg(F.max_by("new_claim_id", "work_id").alias("successor_id"))
    )


def resolve_final_claims(worklist_df: DataFrame) -> DataFrame:
    """Resolve each replaced claim to the last claim in its successor chain. Cycles yield null and set `loops`."""
    chains_df = resolve_chains(get_successors(worklist_df).toDF("node", "successor"))
    return chains_df.select(
        F.col("node").alias("claim_id"),
        F.col("successor").alias("successor_id"),
        F.col("end").alias("final_claim_id"),
        "hops",
        F.col("end").isNull().alias("loops"),
    )


def find_claim_families(worklist_df: DataFrame) -> DataFrame:
    """Label each `claim_id` in the replacement graph with its connected component as `family`."""
    edges_df = _get_replacement_edges(worklist_df).select(
        F.col("claim_id").alias("a"), F.col("new_claim_id").alias("b")
    )
    return connected_components(edges_df).withColumnsRenamed(
        {"node": "claim_id", "component": "family"}
    )


def _get_replacement_edges(worklist_df: DataFrame) -> DataFrame:
    return worklist_df.filter(F.col("claim_id") != F.col("new_claim_id"))
