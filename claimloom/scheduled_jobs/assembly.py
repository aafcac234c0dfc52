"""Denormalize a database server's five flat job tables into the nested `agent_job` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.changes import apply_defaults
from claimloom.operators.joins import join_lookup, join_skewed
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import Store

JOBS_TABLE = "agent_job"


def assemble_jobs(
    store: Store,
    jobs: DataFrame,
    categories: DataFrame,
    job_steps: DataFrame,
    links: DataFrame,
    schedules: DataFrame,
) -> DataFrame:
    """Overwrite `agent_job` with the nested jobs, leaving `runs` empty, and return summary counts per job.

    Steps and schedules are aggregated separately to avoid join fan-out. A link to a missing schedule keeps its next
    run and has nulls in all other fields, including `schedule_id`.
    """
    target_schema = StructType.fromDDL(SCHEMAS[JOBS_TABLE])

    def collect_sorted_structs(column: str) -> Column:
        return F.sort_array(
            F.collect_list(F.struct(*target_schema[column].dataType.elementType.names))
        ).alias(column)

    keyed_links = links.withColumnRenamed("schedule_id", "linked_id")
    job_schedules = join_skewed(
        keyed_links,
        schedules.withColumn("linked_id", F.col("schedule_id")),
        ["linked_id"],
        "left",
        "job_id",
    )
    nested_jobs = (
        join_lookup(jobs, categories, "category_id", "left")
        .join(
            job_steps.groupBy("job_id").agg(collect_sorted_structs("steps")),
            "job_id",
            "left",
        )
        .join(
            job_schedules.groupBy("job_id").agg(collect_sorted_structs("schedules")),
            "job_id",
            "left",
        )
        .withColumns(
            {column: F.coalesce(column, F.array()) for column in ("steps", "schedules")}
        )
    )
    with store.step(store.fresh_name("assemble-jobs")) as step:
        write_result = step.rewrite(
            JOBS_TABLE, apply_defaults(nested_jobs, target_schema, {"runs": F.array()})
        )
        step.notes["jobs"] = write_result.count

    def count_elements(array_column: Column | str) -> Column:
        return F.size(array_column).cast("bigint")

    return write_result.rows.select(
        "job_id",
        F.col("name").alias("job_name"),
        "category_name",
        count_elements("steps").alias("steps"),
        count_elements(F.array_distinct(F.array_compact("steps.database_name"))).alias(
            "databases"
        ),
        count_elements("schedules").alias("schedules"),
        count_elements(
            F.filter("schedules.enabled", lambda enabled: enabled == 1)
        ).alias("enabled_schedules"),
        count_elements(F.filter("schedules.schedule_id", F.isnull)).alias(
            "broken_links"
        ),
    )
