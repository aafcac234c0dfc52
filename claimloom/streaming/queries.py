"""Entry points for the streaming jobs, which read a table's files from a folder as they arrive.

Each job processes the files added since its last call with the same `output`, at most `files_per_batch` per
micro-batch, and returns its table. If the trigger interval `every` is set (e.g. '1 minute'), it keeps running instead.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.run import PERIOD_END, SERVICE_USER, RunContext
from claimloom.reconciliation.rules import LineRules
from claimloom.sources.tables import TableFolder
from claimloom.streaming import dispatch, intake, queues, reconciliation
from claimloom.worklists.routes import ROUTES, Route, get_route
