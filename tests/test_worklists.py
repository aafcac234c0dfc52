"""Tests for worklist draining, reprocessing and enqueueing, including interruptions at each failure point."""

from datetime import timedelta

import pytest

from claimloom.plans.run import RunContext
from claimloom.worklists import queries, sql
from claimloom.worklists.batches import WORKLIST
from claimloom.worklists.outbox import OUTBOX_TABLE
from claimloom.worklists.stages import (
    ADJUDICATE,
    CLEAR,
    BatchOptions,
    acknowledge,
    select_rows,
)
from tests.support import create_dataframe, collect_sorted_rows

NOW = RunContext().at
LATER = NOW + timedelta(hours=2)
FLAGS_SCHEMA = "claim_id bigint, to_process boolean, note string"


def test_limited_batch_acknowledges_all_rows_of_selected_claims(spark):
    rows = [
        (1, 1, 5, None),
        (2, 1, 5, 50),
        (3, 1, 6, 60),
        (4, 1, 7, 50),
        (5, 2, 5, 50),
        (6, None, 5, 50),
    ]
    worklist_df = create_dataframe(
        spark, "batch_worklist", [(*row, False, False, True) for row in rows]
    )
    options = BatchOptions(batch_id=1, limit=2)
    selected_df = select_rows(worklist_df, ADJUDICATE, options)
    assert collect_sorted_rows(selected_df) == [(1, 2, 50)]
    acknowledged_df = acknowledge(
        worklist_df, selected_df, ADJUDICATE, options, NOW
    ).filter("acknowledged")
    assert collect_sorted_rows(
        acknowledged_df, "work_id", "to_adjudicate", "adjudicate_time"
    ) == [(2, False, NOW), (4, False, NOW)]


def test_select_rows_supports_limit_above_single_window_threshold(spark):
    worklist_df = create_dataframe(
        spark,
        "batch_worklist",
        [(n * 3, 1, n, n, False, False, True) for n in range(1500)],
    )
    selected_df = select_rows(worklist_df, ADJUDICATE, BatchOptions(limit=1200))
    assert collect_sorted_rows(selected_df, "claim_id") == [(n,) for n in range(1200)]


@pytest.mark.parametrize(
    "own_flag, expected", [(False, [(2,), (3,)]), (True, [(1,), (2,)])]
)
def test_clear_stage_acknowledges_rows_matching_guard_flag(spark, own_flag, expected):
    flags = [(True, False), (True, True), (None, True)]
    worklist_df = create_dataframe(
        spark,
        "batch_worklist",
        [(n, 1, 5, 50, False, *pair) for n, pair in enumerate(flags, start=1)],
    )
    options = BatchOptions(guard_on_own_flag=own_flag)
    updated_df = acknowledge(
        worklist_df, select_rows(worklist_df, CLEAR, options), CLEAR, options, NOW
    )
    assert collect_sorted_rows(updated_df.filter("acknowledged"), "work_id") == expected
