"""Entry point for running the end-of-day close on a directory of tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.closing.figures import compute_control_totals
from claimloom.plans.run import PERIOD_END, RunContext
from claimloom.reconciliation.daily import run_daily_job
from claimloom.reconciliation.rules import LineRules
from claimloom.sources.restarts import run_or_resume
from claimloom.uploads.loading import Target, load_delimited
from claimloom.worklists.batches import BatchRun
from claimloom.worklists.routes import ROUTES, Route, get_route
from claimloom.worklists.stages import BatchOptions
