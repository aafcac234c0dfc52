"""Reports on job run history: active runs, business-hour load and overlapping runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.business_time import business_micros_between, in_business_hours
from claimloom.functions.clock import micros_between, total_seconds
from claimloom.operators.intervals import find_overlaps

SERVER_ID_COLUMN = "originating_server_id"


def get_finished_runs(jobs: DataFrame) -> DataFrame:
    """Return one row per distinct job run whose `stop` is after its `start`."""
    run = F.col("run")
    return (
        jobs.select(
            "job_id",
            F.col("name").alias("job_name"),
            SERVER_ID_COLUMN,
            F.explode("runs").alias("run"),
        )
        .withColumns(
            {"start": run["start_execution_date"], "stop": run["stop_execution_date"]}
        )
        .filter(F.col("stop") > F.col("start"))
        .drop("run")
        # Unlike array_distinct, which is quadratic on structs, this also spreads a skewed job's runs across partitions.
        .distinct()
    )


def count_active_runs(jobs: DataFrame) -> DataFrame:
    """Count each job's runs that have started but not stopped."""

    def is_active(run: Column) -> Column:
        return (
            run["start_execution_date"].isNotNull()
            & run["stop_execution_date"].isNull()
        )

    active_count = F.zeroifnull(F.array_size(F.filter("runs", is_active))).cast(
        "bigint"
    )
    counts_by_job = jobs.select(
        "job_id", F.col("name").alias("job_name"), active_count.alias("running")
    )
    return counts_by_job.withColumn("is_running", F.col("running") > 0)


def compute_business_hour_load(jobs: DataFrame) -> DataFrame:
    """Compute the total and business-hour duration of each job's finished runs.

    `spilled_runs` counts the runs that start outside business hours and extend into them.
    """
    start, stop = F.col("start"), F.col("stop")
    return (
        get_finished_runs(jobs)
        .withColumn("business_micros", business_micros_between(start, stop))
        .groupBy("job_id", "job_name")
        .agg(
            F.count("*").alias("runs"),
            total_seconds(micros_between(start, stop)).alias("run_seconds"),
            total_seconds(F.col("business_micros")).alias("business_seconds"),
            F.count_if(
                ~in_business_hours(start) & (F.col("business_micros") > 0)
            ).alias("spilled_runs"),
        )
    )


def find_overlapping_jobs(jobs: DataFrame) -> DataFrame:
    """Return the overlap count and total overlap duration for each pair of jobs whose runs overlap on a server."""
    job_id_columns = ("earlier_owner", "later_owner")
    return (
        find_overlaps(get_finished_runs(jobs), SERVER_ID_COLUMN, "job_id")
        .groupBy(
            F.least(*job_id_columns).alias("job_a"),
            F.greatest(*job_id_columns).alias("job_b"),
            SERVER_ID_COLUMN,
        )
        .agg(
            F.count("*").alias("overlap_count"),
            total_seconds(F.col("overlap_micros")).alias("overlap_seconds"),
        )
    )
