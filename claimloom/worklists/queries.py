"""Entry points for draining worklists, reprocessing batches and reporting on both, using a directory of tables."""

from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.plans.run import PERIOD_END, SERVICE_USER, RunContext
from claimloom.reconciliation.jobs import OVERRIDES_TABLE
from claimloom.uploads.lists import get_requested_claim_numbers
from claimloom.worklists import outbox, reports
from claimloom.worklists.batches import WORKLIST, BatchRun
from claimloom.worklists.drain import drain_worklist
from claimloom.worklists.enqueue import enqueue_claims
from claimloom.worklists.replacements import resolve_final_claims
from claimloom.worklists.routes import XML_NAMESPACE, ROUTES, Route, get_route
from claimloom.worklists.stages import (
    REFRESH_OVERRIDES,
    STAGES,
    BatchOptions,
    explode_row_actions,
    select_rows,
)
