"""Look up each claim's provider and payment partner. Payees are null if the lookup tables do not exist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_lookup
from claimloom.plans.lineage import materialize
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.tables import Tables, create_empty_table


def with_payee(claims: DataFrame, tables: Tables) -> DataFrame:
    """Add `provider` and `partner` structs, each null if unknown. `claims` must have one row per `claim_id`."""

    def read_or_empty(table: str) -> DataFrame:
        return (
            tables[table]
            if table in tables
            else create_empty_table(claims.sparkSession, SCHEMAS[table])
        )

    enriched_df = materialize(
        claims.join(read_or_empty("claim_payee"), "claim_id", "left"), "payees"
    )
    for role, table in (("provider", "provider"), ("partner", "payment_partner")):
        enriched_df = join_lookup(
            enriched_df,
            read_or_empty(table).select(f"{role}_id", F.struct("*").alias(role)),
            f"{role}_id",
            "left",
        )
    return enriched_df.select(*claims.columns, "provider", "partner")
