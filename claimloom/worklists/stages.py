"""Batch reprocessing stages and their rules for selecting and acknowledging worklist rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import timestamp
from claimloom.operators.changes import update_where, update_from
from claimloom.operators.ordering import MAX_FIRST_ROWS, first_per_key
from claimloom.operators.running import build_id_slices, number_rows
from claimloom.worklists.routes import Route


@dataclass(frozen=True)
class Stage:
    """An action applied to rows whose `flag` is set. Sent rows are acknowledged only if `guard` is set."""

    number: int
    action: str
    flag: str
    guard: str
    time: str
    bulk: bool


NEGATE = Stage(
    1, "negate", flag="to_negate", guard="to_negate", time="negate_time", bulk=False
)
# Clearing is acknowledged only on rows that are to be adjudicated next.
CLEAR = Stage(
    2, "clear", flag="to_clear", guard="to_adjudicate", time="clear_time", bulk=True
)
ADJUDICATE = Stage(
    3,
    "adjudicate",
    flag="to_adjudicate",
    guard="to_adjudicate",
    time="adjudicate_time",
    bulk=True,
)
ADJUDICATE_ALL = Stage(
    4,
    "adjudicate_all",
    flag="to_adjudicate",
    guard="to_adjudicate",
    time="adjudicate_time",
    bulk=False,
)

CLAIM_STAGES = (NEGATE, CLEAR, ADJUDICATE)
STAGES = {stage.action: stage for stage in (*CLAIM_STAGES, ADJUDICATE_ALL)}
REFRESH_OVERRIDES = "refresh_overrides"
RUN_ORDER = ("negate", "clear", REFRESH_OVERRIDES, "adjudicate", "adjudicate_all")
# Batch timeout, measured from the batch's first command.
TIMEOUT_MINUTES = 120


@dataclass(frozen=True)
class BatchOptions:
    """Options that define the scope of a reprocessing run.

    Without a `batch_id`, all batches are processed independently. `limit` applies per batch and stage.
    `original_ids` sends the original claim instead of its replacement. With `guard_on_own_flag`, rows
    flagged only for clearing are also acknowledged instead of staying pending.
    """

    stages: tuple[str, ...] = ("negate", "clear", "adjudicate")
    batch_id: int | None = None
    original_ids: bool = False
    limit: int | None = None
    guard_on_own_flag: bool = False

    def __post_init__(self):
        if unknown_stages := set(self.stages) - set(RUN_ORDER):
            raise ValueError(
                f"Unknown stages {sorted(unknown_stages)}; choose among: {', '.join(RUN_ORDER)}."
            )
        if self.batch_id is not None and self.batch_id < 1:
            raise ValueError(f"Batches are numbered from 1, not {self.batch_id}.")
        if self.limit is not None and self.limit < 0:
            raise ValueError(f"The limit cannot be {self.limit}.")

    def in_scope(self) -> Column:
        """Return a predicate for the worklist rows in this run. Rows with a null `batch_id` never match."""
        return (
            F.col("batch_id").isNotNull()
            if self.batch_id is None
            else F.col("batch_id") == self.batch_id
        )


def get_claim_id_column(stage: Stage, original_ids: bool = False) -> str:
    """Return the name of the claim ID column that a stage sends. Negation always uses the original claim."""
    return "claim_id" if original_ids or stage == NEGATE else "new_claim_id"


def get_work_id_slices(worklist_df: DataFrame, options: BatchOptions) -> list[Column]:
    """Return the `work_id` slices used for row numbering, or an empty list if the limit is small."""
    return (
        []
        if _has_small_limit(options)
        else build_id_slices(worklist_df.filter(options.in_scope()), "work_id")
    )


def select_rows(
    worklist_df: DataFrame,
    stage: Stage,
    options: BatchOptions,
    slices: list[Column] | None = None,
) -> DataFrame:
    """Return the `batch_id`, `work_id` and `claim_id` to send for each row that a stage processes.

    Rows with a null claim ID count towards the limit but are excluded from the result.
    """
    pending_df = worklist_df.filter(options.in_scope() & F.col(stage.flag)).select(
        "batch_id",
        "work_id",
        F.col(get_claim_id_column(stage, options.original_ids)).alias("claim_id"),
    )
    if _has_small_limit(options):
        pending_df = first_per_key(pending_df, ["batch_id"], ["work_id"], options.limit)
    elif options.limit is not None:
        ranked_df = number_rows(
            pending_df,
            "place",
            ["batch_id"],
            ["work_id"],
            slices or get_work_id_slices(worklist_df, options),
        )
        pending_df = ranked_df.filter(F.col("place") <= options.limit).drop("place")
    return pending_df.filter(F.col("claim_id").isNotNull())


def build_stage_commands(
    worklist_df: DataFrame,
    stage: Stage,
    options: BatchOptions,
    route: Route,
    slices: list[Column],
) -> DataFrame:
    """Build a stage's commands, with `seq` numbered from 1 within each batch in `work_id` order."""
    if stage == ADJUDICATE_ALL:
        batches_df = (
            worklist_df.filter(options.in_scope()).select("batch_id").distinct()
        )
        commands_df = batches_df.withColumns(
            {"seq": F.lit(1), "claim_id": F.lit(None).cast("bigint")}
        )
    else:
        commands_df = number_rows(
            select_rows(worklist_df, stage, options, slices),
            "seq",
            ["batch_id"],
            ["work_id"],
            slices,
        )
    return commands_df.withColumns(
        {
            "stage": F.lit(stage.number),
            "action": F.lit(stage.action),
            "destination": F.lit(route.destination(stage.bulk)),
        }
    )


def acknowledge(
    worklist_df: DataFrame,
    sent_df: DataFrame,
    stage: Stage,
    options: BatchOptions,
    acknowledged_at: datetime,
) -> DataFrame:
    """Update worklist rows after a stage has sent its `select_rows` output, flagging updated rows in `acknowledged`.

    A sent claim is acknowledged on all of its rows in the batch that have the guard set, even those beyond the limit.
    """
    claim_id_col = get_claim_id_column(stage, options.original_ids)
    guard_col = stage.flag if options.guard_on_own_flag else stage.guard
    if guard_col == stage.flag and options.limit is None:
        # Every guarded row with a claim ID was sent, so no join is needed.
        marked_df = worklist_df.withColumn("sent", F.col(claim_id_col).isNotNull())
    else:
        sent_claims_df = sent_df.select(
            "batch_id", F.col("claim_id").alias(claim_id_col)
        ).distinct()
        marked_df = update_from(
            worklist_df, sent_claims_df, ["batch_id", claim_id_col], {}, marker="sent"
        )
    updates = {stage.flag: F.lit(False), stage.time: timestamp(acknowledged_at)}
    return update_where(
        marked_df,
        options.in_scope() & F.col("sent") & F.col(guard_col),
        updates,
        "acknowledged",
    ).drop("sent")


def explode_row_actions(
    worklist_df: DataFrame, original_ids: bool = False
) -> DataFrame:
    """Explode each worklist row into one row per claim-level action, with its `claim_id` and completion status."""
    action_structs = [
        F.struct(
            F.lit(stage.action).alias("action"),
            F.lit(stage.number).alias("stage"),
            F.col(get_claim_id_column(stage, original_ids)).alias("claim_id"),
            F.col(stage.flag).eqNullSafe(True).alias("is_pending"),
            F.col(stage.guard).eqNullSafe(True).alias("is_guarded"),
            F.col(stage.time).alias("done_at"),
        )
        for stage in CLAIM_STAGES
    ]
    return worklist_df.select("work_id", "batch_id", F.inline(F.array(*action_structs)))


def _has_small_limit(options: BatchOptions) -> bool:
    """Return whether the limit is small enough for a batch's selected rows to fit in one window partition."""
    return options.limit is not None and options.limit <= MAX_FIRST_ROWS
