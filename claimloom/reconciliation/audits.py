"""Audit reports on reconciliation coverage, gaps, payment exposure and causes of recurring mismatches."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_money_columns
from claimloom.functions.text import differs
from claimloom.operators.changes import union_all
from claimloom.operators.joins import join_lookup, join_skewed
from claimloom.operators.ordering import first_per_key, nulls_last
from claimloom.payments.totals import compute_line_payments, prefilter_postings
from claimloom.plans.lineage import materialize
from claimloom.reconciliation.assignments import (
    get_network_assignments,
    get_label_mappings,
    with_code_flags,
    with_network_name,
)
from claimloom.reconciliation.plan import Reconciliation
from claimloom.reconciliation.rules import (
    ClaimRules,
    LineRules,
    Rules,
    effective_network,
)
from claimloom.sources.tables import Tables


def compare_exact_and_loose_mismatches(tables: Tables, rules: LineRules) -> DataFrame:
    """Return the result keys that mismatch under exact text comparison, loose comparison, or both."""
    exact_rules = replace(rules, loose_text=False)
    loose_rules = replace(rules, loose_text=True)
    # Exact label matches are a subset of loose matches, so one join covers both comparisons.
    is_exact_mismatch = (
        F.col("repriced_network") == F.col("mapped_label")
    ) & exact_rules.tracks()
    is_loose_mismatch = loose_rules.tracks()
    return (
        get_network_assignments(tables, loose_rules)
        .filter(is_exact_mismatch | is_loose_mismatch)
        .groupBy("result_key_id", "claim_id")
        .agg(
            F.bool_or(is_exact_mismatch).alias("exact_mismatch"),
            F.bool_or(is_loose_mismatch).alias("loose_mismatch"),
        )
    )


def compute_daily_mismatch_rates(tables: Tables) -> DataFrame:
    """Compute the daily and rolling 7-day share of result keys with a mismatched base network, per label."""
    networks = tables["provider_network"]
    claims = (
        tables["claim"].select("claim_id", "repriced_network", "received_date").dropna()
    )
    lines = (
        tables["claim_line"]
        .filter(~F.col("is_negated"))
        .select("claim_procedure_id", "claim_id")
    )
    lines = join_skewed(lines, claims, ["claim_id"], spread_by="claim_procedure_id")
    key_counts = (
        join_skewed(
            tables["result_key"],
            lines,
            ["claim_procedure_id"],
            spread_by="result_key_id",
        )
        .groupBy(
            "repriced_network",
            "received_date",
            F.col("provider_network_id").alias("base_network_id"),
        )
        .agg(F.count("*").alias("keys"))
    )

    expected_networks = (
        get_label_mappings(networks)
        .groupBy("repriced_network")
        .agg(
            F.collect_set(F.coalesce("expected_network", F.lit(""))).alias(
                "expected_names"
            )
        )
    )
    is_mismatch = F.exists(
        "expected_names", lambda name: differs(F.col("base_network"), name)
    )
    daily_counts = (
        with_network_name(key_counts, networks, "base")
        .join(expected_networks, "repriced_network")
        .groupBy("repriced_network", "received_date")
        .agg(
            F.sum("keys").alias("result_keys"),
            _sum_if(is_mismatch, "keys").alias("wrong_keys"),
        )
    )
    window_7d = (
        Window.partitionBy("repriced_network")
        .orderBy(F.unix_date("received_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "wrong_rate": F.col("wrong_keys") / F.col("result_keys"),
            "wrong_rate_7d": F.sum("wrong_keys").over(window_7d)
            / F.sum("result_keys").over(window_7d),
        }
    )


def compute_payment_exposure(tables: Tables, rules: LineRules) -> DataFrame:
    """Aggregate line counts, claim counts and amounts of tracked mismatches by expected and effective network."""
    tracked_assignments = Reconciliation.of(tables, rules).suspects.filter(
        rules.tracks()
    )
    lines = first_per_key(
        tracked_assignments.withColumn("effective_network", effective_network()),
        ["claim_procedure_id"],
        nulls_last(
            "result_key_id",
            "expected_network_id",
            "expected_network",
            "effective_network",
        ),
    )
    network_columns = ("expected_network", "effective_network")
    lines = materialize(
        lines.select("claim_procedure_id", "claim_id", *network_columns), "lines"
    )
    return (
        lines.join(
            compute_line_payments(prefilter_postings(tables["result_amount"], lines)),
            "claim_procedure_id",
            "left",
        )
        .groupBy(*network_columns)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("claim_id").alias("claims"),
            *sum_money_columns("contract_amount", "net_payment"),
        )
    )


def compare_rule_set_findings(
    tables: Tables, claim_rules: ClaimRules, line_rules: LineRules
) -> DataFrame:
    """Return the claims flagged by either rule set, limited to those that are open under the claim rules."""
    # The claim rules retain every assignment the line rules need, so one pass covers both.
    suspects = Reconciliation.of(tables, claim_rules).suspects
    found_by_claim_rules = F.col("by_claim")
    found_by_line_rules = F.col("line_findings") > 0
    return (
        suspects.filter(claim_rules.tracks() | line_rules.tracks())
        .groupBy("claim_id", "repriced_network")
        .agg(
            F.bool_or(claim_rules.tracks()).alias("by_claim"),
            F.count_distinct(F.when(line_rules.tracks(), F.col("result_key_id"))).alias(
                "line_findings"
            ),
        )
        .select(
            "claim_id",
            "repriced_network",
            F.when(found_by_claim_rules & found_by_line_rules, "both")
            .when(found_by_line_rules, "line_rules")
            .otherwise("claim_rules")
            .alias("found_by"),
            "line_findings",
        )
    )


def find_tracking_and_repair_gaps(tables: Tables, rules: LineRules) -> DataFrame:
    """Return the result keys that are tracked but not repaired, or repaired but not tracked."""
    is_repairable = F.when(
        F.col("override_rows").isNull(), rules.may_insert()
    ).otherwise(rules.may_update())
    return (
        Reconciliation.of(tables, rules)
        .suspects.groupBy("result_key_id", "claim_id")
        .agg(
            F.bool_or(rules.tracks()).alias("tracked"),
            F.bool_or(rules.is_mispriced() & is_repairable).alias("repaired"),
        )
        .filter(F.col("tracked") != F.col("repaired"))
    )


def compute_exclusion_funnel(tables: Tables, rules: LineRules) -> DataFrame:
    """Count all claim lines by the first rule that excludes them, or as `checked` if none does."""
    labels = (
        get_label_mappings(tables["provider_network"])
        .select("repriced_network")
        .distinct()
    )
    claims = with_code_flags(tables["claim"], tables["claim_result_code"], rules)
    claims = join_lookup(
        claims, labels.withColumn("is_mapped", F.lit(True)), "repriced_network", "left"
    ).select(
        "claim_id",
        F.lit(True).alias("has_claim"),
        rules.is_recent().alias("is_recent"),
        rules.is_open().alias("is_open"),
        "has_excluded_code",
        "is_mapped",
    )
    results = (
        tables["result_key"]
        .select("claim_procedure_id")
        .distinct()
        .withColumn("has_result", F.lit(True))
    )
    lines = join_skewed(
        tables["claim_line"],
        claims,
        ["claim_id"],
        "left",
        spread_by="claim_procedure_id",
    )

    inclusion_checks = {
        "no_claim": F.col("has_claim"),
        "not_recent": F.col("is_recent"),
        "status": F.col("is_open"),
        "negated": ~F.col("is_negated"),
        "excluded_code": ~F.col("has_excluded_code"),
        "unmapped": F.col("is_mapped"),
        "no_result": F.col("has_result"),
    }
    exclusion_reasons = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in inclusion_checks.items()
    ]
    return (
        lines.join(results, "claim_procedure_id", "left")
        .groupBy(F.coalesce(*exclusion_reasons, F.lit("checked")).alias("reason"))
        .agg(F.count("*").alias("lines"), F.count_distinct("claim_id").alias("claims"))
    )


def audit_labels(claims: DataFrame, networks: DataFrame) -> DataFrame:
    """Return every label in the claims or label mappings, with its most severe finding."""
    claim_counts = (
        claims.groupBy("repriced_network").agg(F.count("*").alias("claims")).dropna()
    )
    mappings = get_label_mappings(networks).withColumn(
        "own_network_id", F.col("expected_network_id")
    )
    mapping_stats = (
        with_network_name(mappings, networks, "own")
        .groupBy("repriced_network")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("expected_network_id").alias("networks"),
            F.bool_or(differs(F.col("expected_network"), F.col("own_network"))).alias(
                "name_differs"
            ),
        )
    )
    finding = (
        F.when(F.col("entries") == 0, "unmapped")
        .when(F.col("networks") > 1, "ambiguous")
        .when(F.col("name_differs"), "name_differs")
        .when(F.col("entries") > 1, "repeated")
        .when(F.col("claims") == 0, "unused")
        .otherwise("ok")
    )
    labels = claim_counts.join(mapping_stats, "repriced_network", "full").fillna(
        0, ["claims", "entries", "networks"]
    )
    return labels.select(
        "repriced_network", "claims", "entries", "networks", finding.alias("finding")
    )


def audit_overrides(tables: Tables, rules: Rules) -> DataFrame:
    """Count each author's overrides that have an unknown network, the wrong level or the same network as the base."""
    base_networks = tables["result_key"].select(
        "result_key_id", F.col("provider_network_id").alias("base_network_id")
    )
    overrides = tables["result_override"].withColumnRenamed(
        "provider_network_id", "override_network_id"
    )
    joined_df = join_skewed(overrides, base_networks, ["result_key_id"], "left")
    expected_level = rules.level_of(F.col("override_network_id"))
    return (
        with_network_name(joined_df, tables["provider_network"], "override")
        .groupBy("created_user_name")
        .agg(
            F.count("*").alias("overrides"),
            F.count_if(~F.col("override_is_known")).alias("unknown_network"),
            F.count_if(
                expected_level.isNotNull()
                & ~expected_level.eqNullSafe(F.col("network_level_id"))
            ).alias("wrong_level"),
            F.count_if(F.col("override_network_id") == F.col("base_network_id")).alias(
                "same_as_base"
            ),
        )
    )


def simulate_repeated_runs(
    tables: Tables, rules: LineRules, num_runs: int
) -> DataFrame:
    """Simulate successive runs and return the tracked, inserted, updated and total override row counts for each."""
    plans = [Reconciliation.of(tables, rules).materialized()]
    while len(plans) < num_runs:
        plans.append(plans[-1].rerun().materialized())
    counts = union_all(
        plan.counts().select(F.lit(run_no).alias("run_no"), "*")
        for run_no, plan in enumerate(plans, start=1)
    )
    initial_row_count = tables["result_override"].agg(F.count("*")).scalar()
    return counts.withColumn(
        "override_rows",
        initial_row_count + F.sum("inserted").over(Window.orderBy("run_no")),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
