"""Entry points for network reconciliation over a directory of tables.

`cutoff` is the earliest claim modification time to include. It defaults to midnight one week before
`run_time` for the line rules, and to a 24-hour lookback for the claim rules. With `loose_text`, label and
name comparisons ignore case and trailing spaces.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.lineage import materialize
from claimloom.plans.run import PERIOD_END, SERVICE_USER, RunContext
from claimloom.reconciliation import audits, daily
from claimloom.reconciliation.assignments import get_network_assignments
from claimloom.reconciliation.compaction import get_latest_overrides
from claimloom.reconciliation.jobs import OVERRIDES_TABLE, WORKLIST_TABLE, reconcile
from claimloom.reconciliation.plan import (
    CLAIM_FINDING_COLUMNS,
    LINE_FINDING_COLUMNS,
    Reconciliation,
)
from claimloom.reconciliation.rules import RULE_SETS, ClaimRules, LineRules, RuleSet
from claimloom.worklists.routes import XML_NAMESPACE, Route
