"""Reconciliation rule sets.

Every rule set evaluates *assignments* (see `assignments.py`). Within a rule set, the tracking, insert and update
predicates intentionally select different rows; `tracking_repair_gaps` reports the differences.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import ClassVar, Literal, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.clock import timestamp
from claimloom.functions.text import differs, map_values, normalize_for_comparison
from claimloom.plans.run import start_of_day


def effective_network() -> Column:
    """Return the network name a line is paid under: the override network, falling back to the base network."""
    return F.coalesce("override_network", "base_network")


@dataclass(frozen=True)
class Rules(ABC):
    """Defines which claims are reconciled and what a repair writes. Without a `cutoff`, no date filter applies."""

    cutoff: datetime | None = None
    # Compare labels and names as a case-insensitive database does, instead of requiring an exact match.
    loose_text: bool = False
    # Status IDs for "closed" and "missing information".
    excluded_statuses: tuple[int, ...] = (4, 15)
    # Result codes of claims whose network is intentionally left unchanged.
    excluded_codes: tuple[int, ...] = (1470, 1838, 1634)
    # Maps network ID to benefit level, for networks that have one.
    network_levels: Mapping[int, int] = field(
        default_factory=lambda: {8: 1, 9: 2, 10: 2, 11: 1, 12: 2}
    )
    # The override reason that marks an automatic repair.
    repair_reason: int = 3

    name: ClassVar[str]
    # One finding is logged per value of this column.
    grain: ClassVar[str]
    tracks_lines_without_result: ClassVar[bool]
    inserts_per_map_entry: ClassVar[bool]
    logs_claim_editor: ClassVar[bool]
    reads_codes: ClassVar[bool] = True

    @classmethod
    def as_of(
        cls,
        run_time: datetime,
        cutoff: datetime | None = None,
        loose_text: bool = False,
    ) -> Self:
        """Create the rules for a run, using the default cutoff unless `cutoff` is given."""
        return cls(cutoff or cls.usual_cutoff(run_time), loose_text)

    @property
    def settings(self) -> dict:
        """The per-run settings, serialized for a step's metadata."""
        return {
            "cutoff": self.cutoff and self.cutoff.isoformat(),
            "loose_text": self.loose_text,
        }

    def with_settings(self, settings: dict) -> Self:
        """Return a copy of these rules with the settings recorded by an earlier run."""
        cutoff = settings["cutoff"] and datetime.fromisoformat(settings["cutoff"])
        return replace(self, cutoff=cutoff, loose_text=settings["loose_text"])

    @staticmethod
    @abstractmethod
    def usual_cutoff(run_time: datetime) -> datetime:
        """Return the start of the default lookback window for a run."""

    @abstractmethod
    def tracks(self) -> Column:
        """Whether an assignment is logged in the worklist."""

    @abstractmethod
    def may_insert(self) -> Column:
        """Whether an override may be inserted for a mispriced result key that has none."""

    @abstractmethod
    def may_update(self) -> Column:
        """Whether a mispriced override may be updated."""

    def is_recent(self) -> Column:
        """Whether a claim was modified at or after the cutoff."""
        return (
            F.lit(True)
            if self.cutoff is None
            else F.col("modified_date") >= timestamp(self.cutoff)
        )

    def is_open(self) -> Column:
        """Whether a claim's status allows repairs. A null status does not."""
        return ~F.col("adjudication_status_id").isin(*self.excluded_statuses)

    def comparable(self, text: Column) -> Column:
        """Normalize a label or name for comparison if `loose_text` is set."""
        return normalize_for_comparison(text) if self.loose_text else text

    def is_unexpected(self, network_name: Column) -> Column:
        """Whether a network name differs from the expected one. Null is treated as an empty string."""
        return differs(
            self.comparable(network_name), self.comparable(F.col("expected_network"))
        )

    def is_mispriced(self) -> Column:
        """Whether the claim's label is mapped and its expected network name differs from the effective one."""
        return F.col("expected_network_id").isNotNull() & self.is_unexpected(
            effective_network()
        )

    def level_of(self, network_id: Column) -> Column:
        """Return a network's benefit level, or null if it has none."""
        return map_values(network_id, self.network_levels)


class LineRules(Rules):
    """The current rules: log one finding per result key and skip claims with an excluded result code."""

    name = "line"
    grain = "result_key_id"
    tracks_lines_without_result = False
    inserts_per_map_entry = False
    logs_claim_editor = False

    @staticmethod
    def usual_cutoff(run_time: datetime) -> datetime:
        return start_of_day(run_time, days_before=7)

    def tracks(self) -> Column:
        return (
            ~F.col("has_excluded_code")
            & self.is_mispriced()
            & effective_network().isNotNull()
        )

    def may_insert(self) -> Column:
        return ~F.col("has_excluded_code")

    def may_update(self) -> Column:
        return F.col("has_allowed_code") & F.col("override_is_known")


class ClaimRules(Rules):
    """The legacy rules: log one finding per claim, mapped or not, and repair regardless of result codes."""

    name = "claim"
    grain = "claim_id"
    tracks_lines_without_result = True
    inserts_per_map_entry = True
    logs_claim_editor = True

    @staticmethod
    def usual_cutoff(run_time: datetime) -> datetime:
        return run_time - timedelta(days=1)

    def tracks(self) -> Column:
        base = F.col("base_network")
        override = F.col("override_network")
        has_network_mismatch = self.is_unexpected(base) | (
            override.isNotNull() & self.is_unexpected(override)
        )
        override_id = F.col("override_network_id")
        not_yet_repaired = override_id.isNull() | (
            override_id != F.col("expected_network_id")
        )
        return F.col("has_allowed_code") & has_network_mismatch & not_yet_repaired

    def may_insert(self) -> Column:
        return F.lit(True)

    def may_update(self) -> Column:
        return F.lit(True)


class RepairRules(ClaimRules):
    """Repair-only variant of the claim rules. No findings are logged, so result codes need not be read."""

    name = "repair"
    tracks_lines_without_result = False
    reads_codes = False

    def tracks(self) -> Column:
        return F.lit(False)


RuleSet = Literal["line", "claim"]
RULE_SETS: Mapping[RuleSet, type[Rules]] = {"line": LineRules, "claim": ClaimRules}
