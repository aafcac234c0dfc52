"""Tests for the reconciliation job steps and both rule sets, using manually derived expected results."""

import csv
from dataclasses import dataclass
from datetime import datetime, timedelta

import pytest

from claimloom.plans.run import RunContext
from claimloom.reconciliation import daily, queries, sql
from claimloom.reconciliation.jobs import OVERRIDES_TABLE, WORKLIST_TABLE
from claimloom.reconciliation.plan import Reconciliation
from claimloom.reconciliation.rules import RULE_SETS, LineRules
from claimloom.worklists.outbox import OUTBOX_TABLE
from tests.support import create_dataframe, list_part_files, collect_sorted_rows

RUN = RunContext()
CUTOFF = datetime(2025, 10, 24)
NETWORKS_BY_LEVEL = {
    8: ["A", "TWICE", "TWICE"],
    9: [],
    10: ["SHARED"],
    11: ["SHARED"],
    13: ["NO LEVEL"],
}
OLD_LEVEL = 7
PENDING_CLAIMS_SQL = f"SELECT claim_id FROM (FROM mismatch_worklist UNION ALL {sql.NEW_WORKLIST_ROWS}) WHERE to_process"


@dataclass(frozen=True)
class ReconciliationCase:
    """A test claim and its expected actions per rule set, one letter per row: T (tracked), I (inserted), U (updated)."""

    by_claim: str
    by_line: str
    label: str | None = "A"
    base: int | None = 9
    overrides: tuple = ()
    codes: tuple = (100,)
    status: int | None = 1
    negated: bool | None = False
    modified: datetime | None = RUN.at
    lines: int = 1
    has_result: bool = True


CASES = {
    "right base": ReconciliationCase("", "", base=8),
    "wrong base": ReconciliationCase("TI", "TI"),
    "wrong base, right override": ReconciliationCase("", "", overrides=(8,)),
    "wrong override": ReconciliationCase("TU", "TU", base=8, overrides=(9,)),
    "wrong override twice, and a right one": ReconciliationCase(
        "TUU", "TUU", overrides=(9, 9, 8)
    ),
    "no base": ReconciliationCase("TI", "I", base=None),
    "override without a network": ReconciliationCase("TU", "T", overrides=(None,)),
    "override to an unknown network": ReconciliationCase("TU", "T", overrides=(99,)),
    "wrong base, no code": ReconciliationCase("I", "TI", codes=()),
    "wrong override, unknown code": ReconciliationCase(
        "U", "T", base=8, overrides=(9,), codes=(None,)
    ),
    "only an excluded code": ReconciliationCase("I", "", codes=(1470,)),
    "wrong override, mixed codes": ReconciliationCase(
        "TU", "U", base=8, overrides=(9,), codes=(1470, 100)
    ),
    "unmapped": ReconciliationCase("T", "", label="a"),
    "no label": ReconciliationCase("T", "", label=None),
    "unmapped but overridden": ReconciliationCase("", "", label="A ", overrides=(9,)),
    "line without a result": ReconciliationCase("T", "", has_result=False),
    "closed": ReconciliationCase("", "", status=4),
    "missing information": ReconciliationCase("", "", status=15),
    "no status": ReconciliationCase("", "", status=None),
    "negated": ReconciliationCase("", "", negated=True),
    "perhaps negated": ReconciliationCase("", "", negated=None),
    "just before the cutoff": ReconciliationCase(
        "", "", modified=CUTOFF - timedelta(microseconds=1)
    ),
    "on the cutoff": ReconciliationCase("TI", "TI", modified=CUTOFF),
    "never modified": ReconciliationCase("", "", modified=None),
    "two lines": ReconciliationCase("TII", "TTII", lines=2),
    "repeated map entry": ReconciliationCase("TII", "TI", label="TWICE"),
    "label under two networks": ReconciliationCase("TIIUU", "TIIUU", label="SHARED"),
    "insert without a level": ReconciliationCase("TI", "TI", label="NO LEVEL"),
    "update without a level": ReconciliationCase(
        "TU", "TU", label="NO LEVEL", overrides=(9,)
    ),
}


@pytest.fixture(scope="module")
def case_tables(spark):
    rows = {
        "claim": [],
        "claim_line": [],
        "claim_result_code": [],
        "result_key": [],
        "result_override": [],
    }
    for claim_id, case in enumerate(CASES.values()):
        rows["claim"].append(
            (claim_id, f"N{claim_id}", case.label, case.status, case.modified, "editor")
        )
        rows["claim_result_code"] += [(claim_id, code) for code in case.codes]
        for line_id in range(claim_id * 10, claim_id * 10 + case.lines):
            rows["claim_line"].append((line_id, claim_id, 1, case.negated))
            rows["result_key"] += [(line_id, line_id, case.base)] * case.has_result
            rows["result_override"] += [
                (line_id, network_id, OLD_LEVEL, 1, 1, "x", "y", CUTOFF, False)
                for network_id in case.overrides
            ]
    rows["provider_network"] = [
        (
            network_id,
            f"Net {network_id}",
            [(label, f"Net {network_id}") for label in labels],
        )
        for network_id, labels in NETWORKS_BY_LEVEL.items()
    ]
    return {
        table: create_dataframe(spark, table, table_rows)
        for table, table_rows in rows.items()
    }


@pytest.fixture(scope="module", params=RULE_SETS)
def outcome(request, case_tables):
    plan = Reconciliation.of(case_tables, RULE_SETS[request.param](CUTOFF))
    worklist_rows = plan.worklist_rows(RUN).collect()
    override_rows = plan.repaired(case_tables[OVERRIDES_TABLE], RUN).collect()
    case_names = list(CASES)
    results_by_case = {name: ([], []) for name in case_names}
    for row in worklist_rows:
        results_by_case[case_names[row.claim_id]][0].append(row)
    for row in override_rows:
        results_by_case[case_names[row.result_key_id // 10]][1].append(row)
    return request.param, results_by_case


@pytest.mark.parametrize("name", CASES)
def test_rule_set_produces_expected_actions(outcome, name):
    rule_set, results_by_case = outcome
    worklist_rows, override_rows = results_by_case[name]
    actions = (
        "T" * len(worklist_rows)
        + "I" * sum(r.inserted for r in override_rows)
        + "U" * sum(r.updated for r in override_rows)
    )
    assert actions == getattr(CASES[name], f"by_{rule_set}")


def test_repair_writes_expected_values(outcome):
    rule_set, results_by_case = outcome
    override_values = {
        name: sorted(tuple(row)[1:9] for row in rows)
        for name, (_, rows) in results_by_case.items()
        if len(rows) < 3
    }
    assert override_values["wrong base"] == [(8, 1, 3, 3, "svc", "svc", RUN.at, True)]
    assert override_values["insert without a level"] == [
        (13, None, 3, 3, "svc", "svc", RUN.at, True)
    ]
    assert override_values["wrong override"] == [(8, 1, 3, 3, "x", "y", CUTOFF, False)]
    assert override_values["update without a level"] == [
        (13, OLD_LEVEL, 3, 3, "x", "y", CUTOFF, False)
    ]
    assert [row[:2] for row in override_values["label under two networks"]] == [
        (10, 2),
        (11, 1),
    ]
    (worklist_row,), _ = results_by_case["wrong override"]
    expected_editor = "editor" if rule_set == "claim" else "svc"
    assert tuple(worklist_row)[2:] == (
        "A",
        "Net 8",
        "Net 9",
        "Net 8",
        True,
        "svc",
        RUN.at,
        RUN.at,
        expected_editor,
    )


def test_loose_text_ignores_case_and_trailing_spaces(spark, case_tables):
    networks = [(8, "Net 8", [("A", "NET 8 ")]), (9, "Net 9", [])]
    tables = {
        **case_tables,
        "provider_network": create_dataframe(spark, "provider_network", networks),
    }

    def get_cases_with_inserts(loose_text):
        inserts = (
            Reconciliation.of(tables, LineRules(CUTOFF, loose_text))
            .inserts(RUN)
            .collect()
        )
        return {list(CASES)[row.result_key_id // 10] for row in inserts}

    exact_cases = get_cases_with_inserts(False)
    loose_cases = get_cases_with_inserts(True)
    assert (exact_cases - loose_cases, loose_cases - exact_cases) == (
        {"right base"},
        {"unmapped"},
    )


def read_exported_report(store):
    files = list_part_files(store.export_path(daily.get_report_name(RUN)))
    return [
        record
        for file in files
        for record in csv.DictReader(file.open(encoding="utf-8", newline=""))
    ]
