"""Entry points for running the turnaround reports on a folder of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.run import PERIOD_END
from claimloom.turnaround import measures
