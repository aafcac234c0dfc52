"""The outbox table, partitioned by action, holding the commands that a relay publishes to the queues.

A command counts as sent once it is in the outbox. The relay delivers each dispatch ordered by `stage`, then `seq`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.xml import build_command_body
from claimloom.operators.changes import apply_defaults
from claimloom.sources.store import Step
from claimloom.worklists.routes import Route

OUTBOX_TABLE = "outbox"
OUTBOX_SCHEMA = """
    dispatch string, batch_id bigint, stage int, seq bigint, work_id bigint, claim_id bigint, logged_day date,
    destination string, body string, action string"""


def body_for(route: Route) -> Column:
    """Build the XML command body from a row's `action` and `claim_id`."""
    return build_command_body(
        F.col("action"), F.col("claim_id"), route.user, route.namespace
    )


def send(step: Step, commands_df: DataFrame, route: Route) -> None:
    """Append commands to the outbox. `action` and `claim_id` are required; other outbox columns are optional."""
    defaults = {
        "dispatch": F.lit(step.name),
        "stage": F.lit(1),
        "destination": F.lit(route.primary),
        "body": body_for(route),
    }
    outbox_df = apply_defaults(commands_df, StructType.fromDDL(OUTBOX_SCHEMA), defaults)
    step.notes["commands"] = step.append(
        OUTBOX_TABLE, outbox_df, partition_by=["action"]
    ).count
