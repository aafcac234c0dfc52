"""Ingest lists of claim numbers as they are uploaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import prefilter_by_keys
from claimloom.plans.lineage import materialize
from claimloom.sources.store import Step, Store
from claimloom.sources.uploads import UploadTable
from claimloom.streaming.runner import run_stream
from claimloom.streaming.upserts import upsert_aggregates
from claimloom.uploads.lists import parse_list_values

REQUESTS_TABLE = "claim_request"


def ingest_claim_lists(
    store: Store, uploads: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain and return a table with one record per requested claim number. Files are deduplicated by path."""

    def upsert_requests(step: Step, files: DataFrame) -> None:
        mentions = parse_list_values(UploadTable(files), "uploaded_at")
        requests = mentions.groupBy(F.col("value").alias("claim_ud")).agg(
            F.count_distinct("file_path").alias("files"),
            F.count("*").alias("mentions"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
        requests = materialize(requests, "requests")
        claim_counts = (
            prefilter_by_keys(store["claim"], requests, "claim_ud")
            .groupBy("claim_ud")
            .agg(F.count("*").alias("claims"))
        )
        increments = requests.join(claim_counts, "claim_ud", "left").fillna(
            {"claims": 0}
        )
        time_aggregations = {"first_uploaded_at": F.min, "last_uploaded_at": F.max}
        upsert_aggregates(
            step,
            REQUESTS_TABLE,
            increments,
            ["claim_ud"],
            files=F.sum,
            mentions=F.sum,
            claims=F.max,
            **time_aggregations
        )

    claim_lists = uploads.filter(F.col("layout") == "claim_list").dropDuplicates(
        ["file_path"]
    )
    run_stream(store, REQUESTS_TABLE, claim_lists, upsert_requests, every=every)
    return store[REQUESTS_TABLE]
