"""Incremental upserts of per-key aggregates. Each micro-batch rewrites only the files that contain its keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import prefilter_by_keys
from claimloom.plans.lineage import materialize
from claimloom.sources.store import Step


def upsert_aggregates(
    step: Step,
    table: str,
    increments: DataFrame,
    keys: Sequence[str],
    **aggregations: Callable[[str], Column]
) -> None:
    """Upsert one row per key into `table`, merging each non-key column with its function in `aggregations`.

    Files are range-partitioned on the first key, which must not be null, so a micro-batch that covers one key range
    leaves the other files untouched. The remaining keys are compared with null-safe equality.
    """
    increments = materialize(increments, "increments")
    if table not in step.store:
        step.notes["written"] = step.append(
            table, increments.repartitionByRange(*keys)
        ).count
        return

    def filter_matching_rows(stored_rows: DataFrame) -> DataFrame:
        candidates = prefilter_by_keys(stored_rows, increments, keys[0]).withColumn(
            "_key", F.struct(*keys)
        )
        return candidates.join(
            increments.select(F.struct(*keys).alias("_key")), "_key", "left_semi"
        )

    snapshot = step.store.snapshot(table)
    step.rely_on(snapshot)
    affected_files = step.store.files_holding(snapshot, filter_matching_rows)
    combined_rows = affected_files.rows.unionByName(increments).repartitionByRange(
        *keys
    )
    merged_totals = combined_rows.groupBy(*keys).agg(
        *(agg_func(column).alias(column) for column, agg_func in aggregations.items())
    )
    step.notes["written"] = step.replace(
        affected_files, merged_totals.select(increments.columns)
    ).count
