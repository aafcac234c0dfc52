"""Entry points for running queue journal audits and latency reports on a directory of tables.

All jobs count duplicate journal events only once.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.journal import audits, gate, latency, sessions
from claimloom.plans.lineage import materialize
from claimloom.plans.run import PERIOD_END
from claimloom.worklists.stages import TIMEOUT_MINUTES, BatchOptions

QUARANTINE_TABLE = "malformed_command"
LAST_UPGRADE = datetime(2025, 9, 15)
