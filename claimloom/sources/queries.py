"""Entry point for copying a database table into the output folder."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.run import PERIOD_END, start_of_day

CLAIM_COLUMNS = (
    "claim_id",
    "claim_ud",
    "repriced_network",
    "adjudication_status_id",
    "modified_date",
    "modified_user_name",
)
