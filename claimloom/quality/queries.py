"""Entry points for data quality checks and profiling over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.changes import union_all
from claimloom.operators.constraints import find_key_violations, find_orphans
from claimloom.quality import profiles

# Expected unique key columns for each table.
UNIQUE_KEYS = {
    "claim": ("claim_ud",),
    "claim_line": ("claim_id", "claim_line_sequence"),
    "result_key": ("claim_procedure_id",),
    "result_override": ("result_key_id",),
    "result_amount": ("adjudication_result_amount_id",),
}

# Maps each parent key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "claim.claim_id": (
        "claim_line.claim_id",
        "claim_result_code.claim_id",
        "mismatch_worklist.claim_id",
        "batch_worklist.claim_id",
        "batch_worklist.new_claim_id",
    ),
    "claim_line.claim_procedure_id": (
        "result_key.claim_procedure_id",
        "result_amount.claim_procedure_id",
    ),
    "result_key.result_key_id": ("result_override.result_key_id",),
    "provider_network.provider_network_id": (
        "result_key.provider_network_id",
        "result_override.provider_network_id",
    ),
}
