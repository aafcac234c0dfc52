"""Entry points for running the scheduled job reports against a directory of tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.ordering import sort_rows
from claimloom.plans.run import PERIOD_END, RunContext
from claimloom.scheduled_jobs import runs
from claimloom.scheduled_jobs.assembly import assemble_jobs
from claimloom.scheduled_jobs.catalog import build_catalog, list_jobs, list_steps
from claimloom.scheduled_jobs.starts import count_planned_starts
from claimloom.sources.exports import read_csv, write_csv

TARGET_DATABASES = ("claims", "intake", "tools")
