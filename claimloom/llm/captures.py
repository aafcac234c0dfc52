"""Group web archive (WARC) records into captures: a response with its request and metadata.

Crawlers differ in which record carries the concurrent-to link, and a capture's records may span multiple files.
Links are therefore traversed in both directions using id-only joins, then the full records are shuffled by capture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_lookup, join_skewed
from claimloom.plans.lineage import materialize, materialize_measured

RECORDS_PER_ROW = 1000

# Record types that contain or reference the fetched content.
_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, and arrays of `requests`, `metadata` and `others`.

    `records` must have `record_id`, `record_type` and `concurrent_to`. Nested records include all input columns, so
    drop unneeded payloads first. `capture_id` is the id of the response, revisit or resource record. Other records
    are assigned to the nearest such record via concurrent-to links, with ties broken by the smallest id. An unmatched
    record becomes its own capture with a null response. Records are deduplicated by id, falling back to a content
    hash when the id is null. Captures with more than `records_per_row` records are split across rows numbered by
    `part`, with the response in part 0. Empty input returns an empty result.
    """
    keyed_df = materialize(
        records.select(
            F.coalesce("record_id", F.sha2(F.to_json(F.struct("*")), 256)).alias("id"),
            F.coalesce(
                F.col("record_type").isin(*_RESPONSE_RECORD_TYPES), F.lit(False)
            ).alias("is_answer"),
            F.struct("*").alias("record"),
        ),
        "records",
    )
    mapping_df = _resolve_capture_ids(keyed_df)
    parts_df = mapping_df.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("parts")
    )
    mapping_df = join_lookup(
        mapping_df,
        materialize(parts_df.filter(F.col("parts") > 1), "crowded"),
        "capture_id",
        "left",
    )

    entry = F.struct("id", "record").alias("entry")
    responses_df = keyed_df.filter("is_answer").select(
        F.col("id").alias("capture_id"), F.lit(0).alias("part"), entry
    )
    others_df = keyed_df.filter(~F.col("is_answer")).join(mapping_df, "id", "left")
    others_df = others_df.select(
        F.coalesce("capture_id", "id"),
        F.zeroifnull(F.pmod(F.xxhash64("id"), "parts")),
        entry,
    )
    deduplicated_entries = F.filter(
        "all", lambda x, i: ~x["id"].eqNullSafe(F.get("all", i - 1)["id"])
    )
    grouped_df = (
        responses_df.union(others_df)
        .groupBy("capture_id", "part")
        .agg(F.sort_array(F.collect_set("entry")).alias("all"))
        .withColumn("all", deduplicated_entries["record"])
    )

    def filter_by_type(*types: str, include: bool = True) -> Column:
        return F.filter(
            "all",
            lambda record: record["record_type"].isin(*types).eqNullSafe(True)
            == include,
        )

    return grouped_df.select(
        "capture_id",
        "part",
        F.get(filter_by_type(*_RESPONSE_RECORD_TYPES), 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
        filter_by_type(
            *_RESPONSE_RECORD_TYPES, "request", "metadata", include=False
        ).alias("others"),
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an `original` column holding the full capture row referenced by each revisit's `response.refers_to`.

    It is null for other captures and when the referenced record is missing. The join is skew-tolerant, so any
    fraction of the revisits may reference the same original.
    """
    captures_df = materialize(captures.drop("original"), "captures")
    refers_to = F.col("response.refers_to")
    originals_df = captures_df.filter(
        F.col("response").isNotNull() & refers_to.isNull()
    ).select(F.col("capture_id").alias("_wanted"), F.struct("*").alias("original"))
    revisits_df = captures_df.filter(refers_to.isNotNull()).withColumn(
        "_wanted", refers_to
    )
    resolved_df = join_skewed(
        revisits_df, originals_df, ["_wanted"], "left", spread_by="capture_id"
    ).drop("_wanted")
    return captures_df.filter(refers_to.isNull()).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _resolve_capture_ids(keyed_df: DataFrame) -> DataFrame:
    """Map each reachable non-response `id` to a `capture_id` by breadth-first search, one hop per iteration."""
    links = keyed_df.select(
        "id", F.explode("record.concurrent_to").alias("other")
    ).dropna()
    edge_pair = F.array(
        F.struct("id", "other"),
        F.struct(F.col("other").alias("id"), F.col("id").alias("other")),
    )
    edges = links.select(F.inline(edge_pair))
    frontier = keyed_df.filter("is_answer").select(
        "id", F.col("id").alias("capture_id")
    )
    unresolved = keyed_df.filter(~F.col("is_answer")).select("id")
    resolved = frontier.limit(0)
    while True:
        adjacent = join_skewed(
            edges, frontier.withColumnRenamed("id", "other"), ["other"], spread_by="id"
        ).drop("other")
        assignments, metrics = materialize_measured(
            adjacent.unionByName(
                unresolved.withColumn("waits", F.lit(True)), allowMissingColumns=True
            )
            .groupBy("id")
            .agg(
                F.min("capture_id").alias("capture_id"),
                F.bool_or("waits").alias("waits"),
            )
            .filter("waits")
            .drop("waits"),
            "attachments",
            records=F.count("*"),
            attached=F.count("capture_id"),
        )
        frontier = assignments.dropna()
        unresolved = assignments.filter(F.col("capture_id").isNull()).select("id")
        resolved = resolved.union(frontier)
        if metrics["attached"] in (0, metrics["records"]):
            return resolved
