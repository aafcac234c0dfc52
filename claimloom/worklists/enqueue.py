"""Create a reprocessing batch from a list of claim numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.changes import (
    anti_join,
    apply_defaults,
    get_max_ids,
    semi_join,
)
from claimloom.operators.running import build_id_slices, number_rows
from claimloom.plans.lineage import materialize
from claimloom.sources.store import Store
from claimloom.worklists.batches import WORKLIST

UNKNOWN_NUMBERS_TABLE = "unknown_claim_number"


def enqueue_claims(store: Store, claim_numbers_df: DataFrame) -> DataFrame:
    """Append and return a batch that clears and adjudicates the claims with the given `claim_ud` values.

    Claims already pending in any batch are skipped, so repeating the call adds no rows. Claim numbers
    that match no claim overwrite the `unknown_claim_number` table.
    """
    with store.step(store.fresh_name("enqueue")) as step:
        worklist_df, claim_numbers_df = step.read_exclusively(WORKLIST), materialize(
            claim_numbers_df, "numbers"
        )
        matched_df = materialize(
            semi_join(
                store["claim"].select("claim_id", "claim_ud"),
                claim_numbers_df,
                ["claim_ud"],
            ),
            "named",
        )
        pending_df = worklist_df.filter(F.col("to_clear") | F.col("to_adjudicate"))
        new_claims_df = anti_join(
            matched_df.select("claim_id"), pending_df, ["claim_id"]
        )

        last_work_id, last_batch_id = get_max_ids(worklist_df, "work_id", "batch_id")
        defaults = {
            "work_id": F.col("place") + last_work_id,
            "batch_id": F.lit(last_batch_id + 1),
            "to_negate": F.lit(False),
            "to_clear": F.lit(True),
            "to_adjudicate": F.lit(True),
        }
        numbered_df = number_rows(
            new_claims_df,
            "place",
            [],
            ["claim_id"],
            build_id_slices(matched_df, "claim_id"),
        )
        batch = step.append(
            WORKLIST, apply_defaults(numbered_df, worklist_df.schema, defaults)
        )
        matched_numbers_df = matched_df.select("claim_ud").distinct()
        unmatched = step.rewrite(
            UNKNOWN_NUMBERS_TABLE,
            claim_numbers_df.join(matched_numbers_df, "claim_ud", "left_anti"),
        )
        step.notes.update(enqueued=batch.count, unknown_numbers=unmatched.count)
    return batch.rows
