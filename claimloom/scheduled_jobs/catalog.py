"""Job catalog reports, with codes and packed times decoded into readable text.

Steps and schedules are nested in each job's row, so these reports need no joins and only shuffle to sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import format_timestamp
from claimloom.functions.packed import format_packed_time, format_run_time
from claimloom.functions.text import map_values

# Scheduler codes for a schedule's frequency, run days and intraday repeat unit.
FREQUENCIES = {
    1: "One time only",
    4: "Daily",
    8: "Weekly",
    16: "Monthly",
    32: "Monthly relative",
    64: "When SQL Server Agent starts",
    128: "When computer is idle",
}
RECURRING_FREQUENCIES = (4, 8, 16, 32)
DAYS = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
    8: "Day",
    9: "Weekdays",
    10: "Weekend days",
}
SUBDAY_TYPES = {1: "At the specified time", 2: "Seconds", 4: "Minutes", 8: "Hours"}
STATUSES = {1: "Enabled", 0: "Disabled"}
NO_SCHEDULE = "No Schedule"
NOT_APPLICABLE = "N/A"

_DETAIL_COLUMNS = (
    "version_number",
    "start_step_id",
    "category_id",
    "category_name",
    "owner_sid",
    "notify_level_eventlog",
    "notify_level_email",
    "notify_level_netsend",
    "notify_level_page",
    "notify_email_operator_id",
    "notify_netsend_operator_id",
    "notify_page_operator_id",
    "delete_level",
    "originating_server_id",
    "master_server_id",
)


def list_jobs(jobs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each job's identifying columns plus any `extra_columns`."""
    job_name = F.col("name").alias("job_name")
    return jobs.select(
        "job_id",
        job_name,
        "enabled",
        "description",
        "date_created",
        "date_modified",
        *extra_columns
    )


def build_catalog(
    jobs: DataFrame, databases: Sequence[str] | None, detailed: bool, format_dates: bool
) -> DataFrame:
    """Return one row per job and distinct schedule description.

    If `databases` is given, keep jobs that have no steps or have a step that may target one of them.
    `target_databases` always lists the databases of all the job's steps, regardless of this filter.
    """
    steps = F.col("steps")
    has_steps = F.coalesce(F.size(steps) > 0, F.lit(False))
    if databases is not None:
        jobs = jobs.filter(
            ~has_steps
            | F.exists(
                steps["database_name"],
                lambda name: _may_target_databases(name, databases),
            )
        )

    database_names = F.transform(
        steps["database_name"], lambda name: F.coalesce(name, F.lit(NOT_APPLICABLE))
    )
    target_databases = F.when(
        has_steps, F.array_join(F.array_sort(F.array_distinct(database_names)), ", ")
    )
    schedules = F.when(F.size("schedules") > 0, F.col("schedules")).otherwise(
        F.array(F.lit(None))
    )
    descriptions = F.transform(
        schedules, lambda schedule: describe_schedule(schedule, detailed)
    )
    jobs = jobs.withColumn("described", F.sort_array(descriptions))
    # Deduplicate by comparing adjacent sorted elements, because `array_distinct` is quadratic on structs.
    distinct_descriptions = F.filter(
        "described", lambda x, i: ~x.eqNullSafe(F.get("described", i - 1))
    )
    extra_columns = _DETAIL_COLUMNS if detailed else ("category_name",)
    catalog = list_jobs(
        jobs,
        *extra_columns,
        target_databases.alias("target_databases"),
        F.inline(distinct_descriptions)
    )
    if format_dates:
        catalog = catalog.withColumns(
            {
                column: format_timestamp(F.col(column))
                for column in ("date_created", "date_modified")
            }
        )
    return catalog


def describe_schedule(schedule: Column, detailed: bool) -> Column:
    """Decode a schedule into a struct of readable fields. A null schedule is labeled 'No Schedule'.

    All recurring frequencies share one day-name lookup, so 'every 1 days' is displayed as 'Sunday'.
    """
    interval = schedule["freq_interval"]
    subday_type = schedule["freq_subday_type"]
    interval_label = F.coalesce(map_values(interval, DAYS), interval.cast("string"))
    is_recurring = schedule["freq_type"].isin(*RECURRING_FREQUENCIES)
    detail_fields = {
        "frequency_interval": F.when(is_recurring, interval_label).otherwise(
            NOT_APPLICABLE
        ),
        "subday_type": F.coalesce(
            map_values(subday_type, SUBDAY_TYPES), F.lit(NOT_APPLICABLE)
        ),
    }
    fields = {
        "schedule_name": F.when(
            schedule["schedule_id"].isNull(), NO_SCHEDULE
        ).otherwise(schedule["name"]),
        "schedule_status": F.coalesce(
            map_values(schedule["enabled"], STATUSES), F.lit(NO_SCHEDULE)
        ),
        "frequency": F.coalesce(
            map_values(schedule["freq_type"], FREQUENCIES), F.lit("Unknown")
        ),
        **(detail_fields if detailed else {}),
        "time_or_interval": F.when(
            subday_type == 1, format_packed_time(schedule["active_start_time"])
        ).otherwise(schedule["freq_subday_interval"].cast("string")),
        "next_run": format_run_time(
            schedule["next_run_date"], schedule["next_run_time"]
        ),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def list_steps(
    jobs: DataFrame, databases: Sequence[str] | None, format_dates: bool
) -> DataFrame:
    """Return one row per step that may target `databases`, optionally formatting its packed last run time."""
    steps = jobs.select(
        "job_id", F.col("name").alias("job_name"), F.explode("steps").alias("step")
    )
    steps = steps.select("job_id", "job_name", "step.*")
    if databases is not None:
        steps = steps.filter(_may_target_databases(F.col("database_name"), databases))
    if not format_dates:
        return steps
    formatted_steps = steps.withColumn(
        "last_run_date", format_run_time(F.col("last_run_date"), F.col("last_run_time"))
    )
    return formatted_steps.withColumnRenamed("last_run_date", "last_run").drop(
        "last_run_time"
    )


def _may_target_databases(database: Column, databases: Sequence[str]) -> Column:
    """Whether a step may target one of `databases`. A step with a null or empty database name could target any."""
    return database.isNull() | database.isin("", *databases)
