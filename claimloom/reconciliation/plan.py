"""DataFrame plan for one reconciliation run: findings, inserts, updates and the resulting overrides."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import timestamp
from claimloom.operators.changes import update_where, update_from
from claimloom.operators.ordering import first_per_key, nulls_last
from claimloom.plans.lineage import materialize
from claimloom.plans.run import RunContext
from claimloom.reconciliation.assignments import (
    get_network_assignments,
    with_label_mappings,
    with_network_name,
)
from claimloom.reconciliation.rules import Rules
from claimloom.sources.tables import Tables

NETWORK_NAME_COLUMNS = ("base_network", "override_network", "expected_network")
LINE_FINDING_COLUMNS = (
    "result_key_id",
    "claim_id",
    "claim_ud",
    "repriced_network",
    "claim_line_sequence",
    *NETWORK_NAME_COLUMNS,
)
CLAIM_FINDING_COLUMNS = (
    "claim_id",
    "claim_ud",
    "repriced_network",
    "modified_user_name",
    *NETWORK_NAME_COLUMNS,
)

# Result key columns required by the rules, excluding the override columns.
_RESULT_KEY_COLUMNS = (
    "result_key_id",
    "repriced_network",
    "has_excluded_code",
    "has_allowed_code",
    "base_network",
)


@dataclass(frozen=True)
class Reconciliation:
    """Derives findings, inserts and updates from `suspects`, the assignments that are tracked or mispriced.

    Tracking uses the overrides as they were before the repair. Updates also apply to newly inserted rows.
    """

    rules: Rules
    suspects: DataFrame
    networks: DataFrame

    @classmethod
    def of(cls, tables: Tables, rules: Rules) -> "Reconciliation":
        """Build the reconciliation plan for the claims in `tables`."""
        suspects = get_network_assignments(tables, rules).filter(
            rules.tracks() | rules.is_mispriced()
        )
        return cls(rules, suspects, tables["provider_network"])

    def materialized(self) -> "Reconciliation":
        """Materialize `suspects` so the large joins run once and downstream queries read only the small result."""
        return replace(self, suspects=materialize(self.suspects, "suspects"))

    def findings(self) -> DataFrame:
        """Return the first tracked assignment per result key, or per claim under the claim rules."""
        sort_columns = (
            "claim_procedure_id",
            "result_key_id",
            "expected_network_id",
            "expected_network",
            "override_network",
        )
        return first_per_key(
            self.suspects.filter(self.rules.tracks()),
            [self.rules.grain],
            nulls_last(*sort_columns),
        )

    def worklist_rows(self, run: RunContext) -> DataFrame:
        """Build a pending mismatch worklist row for each finding."""
        return self.findings().select(
            "claim_id",
            "claim_ud",
            "repriced_network",
            *NETWORK_NAME_COLUMNS,
            F.lit(True).alias("to_process"),
            F.lit(run.user).alias("created_user_name"),
            timestamp(run.at).alias("created_date"),
            timestamp(run.at).alias("modified_date"),
            (
                "modified_user_name"
                if self.rules.logs_claim_editor
                else F.lit(run.user).alias("modified_user_name")
            ),
        )

    def inserts(self, run: RunContext) -> DataFrame:
        """Build override rows for mispriced keys that have none, flagged as `updated` if corrected in the same run.

        This happens when a label maps to multiple networks, or to a name that differs from the network's own.
        """
        network_id = F.col("override_network_id")
        exploded_df = self._inserted().withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "override_rows"))
        )
        new_overrides = exploded_df.select(
            "result_key_id",
            network_id.alias("provider_network_id"),
            self.rules.level_of(network_id).alias("network_level_id"),
            F.lit(self.rules.repair_reason).alias("network_reason_id"),
            F.lit(self.rules.repair_reason).alias("level_reason_id"),
            F.lit(run.user).alias("created_user_name"),
            F.lit(run.user).alias("modified_user_name"),
            timestamp(run.at).alias("modified_date"),
            F.lit(True).alias("active"),
            "new_network_id",
        )
        needs_update = F.col("new_network_id").isNotNull()
        return update_where(
            new_overrides, needs_update, self._corrections(), marker="updated"
        ).drop("new_network_id")

    def updates(self) -> DataFrame:
        """Return the `new_network_id` and `override_rows` per `result_key_id` and `provider_network_id` to update.

        Together with `inserts`, this forms the full change set for a MERGE, where the table format supports it.
        """
        overrides_to_update = self._existing().filter(
            F.col("new_network_id").isNotNull()
        )
        network_id = F.col("override_network_id").alias("provider_network_id")
        return overrides_to_update.select(
            "result_key_id", network_id, "new_network_id", "override_rows"
        )

    def repaired(self, overrides: DataFrame, run: RunContext) -> DataFrame:
        """Return `overrides` with the repairs applied and changed rows flagged as `inserted` or `updated`."""
        join_keys = ["result_key_id", "provider_network_id"]
        existing_overrides = update_from(
            overrides, self.updates(), join_keys, self._corrections(), marker="updated"
        )
        new_overrides = self.inserts(run)
        return existing_overrides.withColumn("inserted", F.lit(False)).unionByName(
            new_overrides.withColumn("inserted", F.lit(True))
        )

    def counts(self) -> DataFrame:
        """Return a single row with the `tracked`, `inserted` and `updated` row counts."""
        row_count = F.col("override_rows")
        updated_count = F.when(F.col("new_network_id").isNotNull(), row_count).alias(
            "updated"
        )
        tracked_keys = (
            self.suspects.filter(self.rules.tracks())
            .select(self.rules.grain)
            .distinct()
        )
        metrics_df = (
            tracked_keys.select(F.lit(1).alias("tracked"))
            .unionByName(
                self._inserted().select(row_count.alias("inserted"), updated_count),
                allowMissingColumns=True,
            )
            .unionByName(
                self._existing().select(updated_count), allowMissingColumns=True
            )
        )
        return metrics_df.agg(
            *(
                F.zeroifnull(F.sum(metric)).alias(metric)
                for metric in metrics_df.columns
            )
        )

    def rerun(self) -> "Reconciliation":
        """Return the plan for the next run, valid only for computing `counts` at the result key grain.

        Non-suspect assignments are not modified and cannot become suspects, so the large tables are not reread.
        """
        network_id = F.coalesce("new_network_id", "override_network_id").alias(
            "override_network_id"
        )
        grouped_overrides = (
            self._existing()
            .unionByName(self._inserted())
            .groupBy(*_RESULT_KEY_COLUMNS, network_id)
        )
        candidates = self._assignments(
            grouped_overrides.agg(F.sum("override_rows").alias("override_rows"))
        )
        return replace(
            self,
            suspects=candidates.filter(self.rules.tracks() | self.rules.is_mispriced()),
        )

    def _existing(self) -> DataFrame:
        return self._with_new_network(
            self.suspects.filter(F.col("override_rows").isNotNull())
        )

    def _inserted(self) -> DataFrame:
        lacks_override = (
            F.col("result_key_id").isNotNull() & F.col("override_rows").isNull()
        )
        row_count = (
            F.count("*")
            if self.rules.inserts_per_map_entry
            else F.lit(1).cast("bigint")
        )
        override_counts = (
            self.suspects.filter(
                lacks_override & self.rules.is_mispriced() & self.rules.may_insert()
            )
            # Repartition so this aggregation and the next share a single shuffle.
            .repartition("result_key_id")
            .groupBy(
                *_RESULT_KEY_COLUMNS,
                F.col("expected_network_id").alias("override_network_id"),
            )
            .agg(row_count.alias("override_rows"))
        )
        return self._with_new_network(self._assignments(override_counts))

    def _assignments(self, override_counts: DataFrame) -> DataFrame:
        return with_label_mappings(
            with_network_name(override_counts, self.networks, "override"),
            self.networks,
            self.rules,
        )

    def _with_new_network(self, candidates: DataFrame) -> DataFrame:
        """Return the lowest expected network ID among mismatched mappings, if any, per key and override network."""
        corrected_network_id = F.when(
            self.rules.is_mispriced() & self.rules.may_update(),
            F.col("expected_network_id"),
        )
        grouped_overrides = candidates.groupBy(
            *_RESULT_KEY_COLUMNS, "override_network_id", "override_rows"
        )
        return grouped_overrides.agg(
            F.min(corrected_network_id).alias("new_network_id")
        )

    def _corrections(self) -> dict[str, Column]:
        return {
            "provider_network_id": F.col("new_network_id"),
            "network_level_id": F.coalesce(
                self.rules.level_of(F.col("new_network_id")), "network_level_id"
            ),
            "network_reason_id": F.lit(self.rules.repair_reason),
            "level_reason_id": F.lit(self.rules.repair_reason),
        }
