"""Joins that build the network assignments used by all reconciliation logic.

An *assignment* is a row with three network names for one result key: the **base** network the line was
priced under, the network of one of its **overrides**, and the network **expected** by one mapping of the
claim's repricing label.

The network table does not grow with claim volume and is broadcast after a size check. It is joined last
so that IDs are shuffled instead of names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import join_lookup, join_skewed, prefilter_by_keys
from claimloom.plans.lineage import materialize
from claimloom.plans.sizing import is_small_input
from claimloom.reconciliation.rules import Rules
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.tables import Tables, create_empty_table

_RESULT_CODES_TABLE = "claim_result_code"
_LINE_COLUMNS = ["claim_procedure_id", "claim_id", "claim_line_sequence", "is_negated"]


def get_label_mappings(networks: DataFrame) -> DataFrame:
    """Return one row per `network_map` entry with a non-null label, including duplicates."""
    entries = networks.select(
        "provider_network_id", F.explode("network_map").alias("entry")
    )
    return entries.filter(F.col("entry.repriced_network").isNotNull()).select(
        "entry.repriced_network",
        F.col("provider_network_id").alias("expected_network_id"),
        F.col("entry.provider_network_nm").alias("expected_network"),
    )


def with_network_name(df: DataFrame, networks: DataFrame, prefix: str) -> DataFrame:
    """Look up `<prefix>_network_id`, adding `<prefix>_network` and `<prefix>_is_known`."""
    is_known_column = f"{prefix}_is_known"
    network_names = networks.select(
        F.col("provider_network_id").alias(f"{prefix}_network_id"),
        F.col("provider_network_nm").alias(f"{prefix}_network"),
        F.lit(True).alias(is_known_column),
    )
    return join_lookup(df, network_names, f"{prefix}_network_id", "left").withColumn(
        is_known_column, F.col(is_known_column).isNotNull()
    )


def with_code_flags(
    claims: DataFrame, result_codes: DataFrame, rules: Rules
) -> DataFrame:
    """Add `has_excluded_code` and `has_allowed_code`. Spark optimizes away the join for an unused flag."""
    is_excluded = F.col("result_code_id").isin(*rules.excluded_codes)
    for flag, condition in (
        ("has_excluded_code", is_excluded),
        ("has_allowed_code", ~is_excluded),
    ):
        flagged_claims = (
            result_codes.filter(condition)
            .select("claim_id")
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        claims = claims.join(flagged_claims, "claim_id", "left").withColumn(
            flag, F.col(flag).isNotNull()
        )
    return claims


def filter_tables_by_claims(
    tables: Tables, claims: DataFrame, overrides: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Return the input tables for reconciling the `claims` that are in scope for the rules.

    In-scope claims, such as a micro-batch or the last few days, are a small fraction of a large table. Large
    tables are therefore prefiltered by ID range, and by exact key if the keys are small enough to broadcast,
    so the cost scales with the selected claims rather than the full history.
    """
    lines = tables["claim_line"]
    result_keys = tables["result_key"]
    result_codes = (
        tables[_RESULT_CODES_TABLE]
        if rules.reads_codes
        else create_empty_table(claims.sparkSession, SCHEMAS[_RESULT_CODES_TABLE])
    )
    if not is_small_input(lines):
        claims = materialize(
            claims.filter(rules.is_recent() & rules.is_open()), "claims"
        )
        result_codes = prefilter_by_keys(result_codes, claims, "claim_id")
        lines = materialize(
            prefilter_by_keys(lines.select(_LINE_COLUMNS), claims, "claim_id"), "lines"
        )
        result_keys = materialize(
            prefilter_by_keys(result_keys, lines, "claim_procedure_id"), "keys"
        )
        overrides = prefilter_by_keys(overrides, result_keys, "result_key_id")
    return {
        "claim": claims,
        _RESULT_CODES_TABLE: result_codes,
        "claim_line": lines,
        "result_key": result_keys,
        "result_override": overrides,
        "provider_network": tables["provider_network"],
    }


def get_priced_lines(tables: Tables, rules: Rules) -> DataFrame:
    """Return one row per result key for non-negated lines of recent open claims, with claim columns and code flags."""
    claims = tables["claim"].filter(rules.is_recent() & rules.is_open())
    claims = claims.select(
        "claim_id", "claim_ud", "repriced_network", "modified_user_name"
    )
    claims = with_code_flags(claims, tables[_RESULT_CODES_TABLE], rules)

    lines = tables["claim_line"].filter(~F.col("is_negated"))
    lines = lines.select("claim_procedure_id", "claim_id", "claim_line_sequence")
    lines = join_skewed(lines, claims, ["claim_id"], spread_by="claim_procedure_id")

    result_keys = tables["result_key"].withColumnRenamed(
        "provider_network_id", "base_network_id"
    )
    join_type = "right" if rules.tracks_lines_without_result else "inner"
    return join_skewed(
        result_keys, lines, ["claim_procedure_id"], join_type, spread_by="result_key_id"
    )


def get_lines_with_overrides(tables: Tables, rules: Rules) -> DataFrame:
    """Join `get_priced_lines` to overrides and network names, giving one row per result key and override network.

    `override_rows` is the number of matching overrides, or null if the key has none. Overrides are aggregated
    before the join so that a hot key cannot overload a task.
    """
    override_counts = (
        tables["result_override"]
        .groupBy("result_key_id", "provider_network_id")
        .count()
        .toDF("overridden_key_id", "override_network_id", "override_rows")
    )
    # Fall back to the line ID for lines without a result to avoid null-key skew.
    join_key = F.coalesce("result_key_id", "claim_procedure_id")
    join_condition = (join_key == F.col("overridden_key_id")) & F.col(
        "result_key_id"
    ).isNotNull()
    joined_df = (
        get_priced_lines(tables, rules)
        .join(override_counts, join_condition, "left")
        .drop("overridden_key_id")
    )
    networks = tables["provider_network"]
    return with_network_name(
        with_network_name(joined_df, networks, "base"), networks, "override"
    )


def with_label_mappings(df: DataFrame, networks: DataFrame, rules: Rules) -> DataFrame:
    """Join each row to every mapping of its label. `mapped_label` and the expected columns are null if unmapped."""
    mappings = get_label_mappings(networks).withColumnRenamed(
        "repriced_network", "mapped_label"
    )
    mappings = mappings.withColumn("_label", rules.comparable(F.col("mapped_label")))
    keyed_df = df.withColumn("_label", rules.comparable(F.col("repriced_network")))
    return join_lookup(keyed_df, mappings, "_label", "left").drop("_label")


def get_network_assignments(tables: Tables, rules: Rules) -> DataFrame:
    """Return all network assignments for the lines that are in scope for the rules."""
    return with_label_mappings(
        get_lines_with_overrides(tables, rules), tables["provider_network"], rules
    )
