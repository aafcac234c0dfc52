"""Idempotent loading of uploaded files into stored tables.

Each target table has a `<table>_files` table that tracks processed files and, for delimited files, a
`<table>_rejected` table of invalid lines. All are committed atomically in one step, so a restart never
sees a partially loaded file.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.clock import timestamp
from claimloom.operators.changes import (
    anti_join,
    apply_defaults,
    assign_ids,
    get_max_ids,
    semi_join,
)
from claimloom.operators.constraints import find_key_violations
from claimloom.plans.lineage import materialize_measured
from claimloom.plans.run import RunContext
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import Step, Store, Written
from claimloom.sources.uploads import Uploads
from claimloom.uploads.layouts import Layout, check_lines, is_good

# File statuses: loaded into the table, failed with too many invalid lines, or skipped as unreadable.
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

_OUTCOME_SCHEMA = "file_path string, status string"


@dataclass(frozen=True)
class Target:
    """A target table with its schema, surrogate key, and default values for missing columns."""

    table: str
    columns: str
    key: str
    defaults: Mapping[str, Column]

    @classmethod
    def audited(cls, table: str, layout: Layout, run: RunContext) -> "Target":
        """Build a target with the layout's fields plus an id, the source file, and load time and user audit columns."""
        columns = f"id bigint, file_path string, {layout.columns}, import_date timestamp_ntz, created_by string"
        return cls(
            table,
            columns,
            "id",
            {"import_date": timestamp(run.at), "created_by": F.lit(run.user)},
        )

    @classmethod
    def result_amounts(cls, run: RunContext) -> "Target":
        """Build the target for the wide `result_amount` table."""
        defaults = {
            "plan_iteration_index": F.lit(1),
            "created_user_name": F.lit(run.user),
            "created_date": timestamp(run.at),
            "modified_user_name": F.lit(run.user),
            "modified_date": timestamp(run.at),
        }
        return cls(
            "result_amount",
            SCHEMAS["result_amount"],
            "adjudication_result_amount_id",
            defaults,
        )

    def append(self, step: Step, df: DataFrame, natural_key: Sequence[str]) -> Written:
        """Append rows with the next available ids, and validate key uniqueness across the whole table."""
        existing_keys_df = step.read_exclusively(
            self.table, f"{self.key} bigint"
        ).select(self.key)
        keyed_df = assign_ids(
            df, self.key, *get_max_ids(existing_keys_df, self.key), natural_key
        )
        appended = step.append(
            self.table,
            apply_defaults(keyed_df, StructType.fromDDL(self.columns), self.defaults),
        )
        if not find_key_violations(
            existing_keys_df.unionByName(appended.rows.select(self.key)), [self.key]
        ).isEmpty():
            raise ValueError(f"{self.key} is not unique")
        return appended


@dataclass(frozen=True)
class LoadResult:
    """The rows appended by a load and the outcome of each file."""

    rows: DataFrame
    files: DataFrame


def load_delimited(
    store: Store,
    uploads: Uploads,
    layout: Layout,
    target: Target,
    max_errors: int | None = None,
) -> LoadResult:
    """Append the valid lines of new files to the target. A file with over `max_errors` invalid lines loads no rows.

    Failed files are retried on every later load, but are recorded again only if their lines have changed.
    """
    with store.step(store.fresh_name(f"load/{target.table}")) as step:
        history_df = step.read_exclusively(
            f"{target.table}_files", f"{_OUTCOME_SCHEMA}, version bigint"
        )
        new_uploads = uploads.skipping(history_df.filter(F.col("status") == LOADED))
        checked_df = check_lines(new_uploads, layout, store)
        outcomes_df, metrics = materialize_measured(
            _with_unreadable_files(
                _compute_file_outcomes(new_uploads, checked_df, max_errors), new_uploads
            ),
            "files",
            lines=F.zeroifnull(F.sum(F.col("good_lines") + F.col("bad_lines"))),
            to_load=F.zeroifnull(F.sum("loaded_rows")),
            not_loaded=F.count_if(F.col("status") != LOADED),
        )
        recorded = step.append(
            f"{target.table}_files",
            _get_unrecorded_outcomes(
                outcomes_df, history_df, "file_path", "status", "version"
            ),
        )

        valid_df, invalid_df = checked_df.filter(is_good()), checked_df.filter(
            ~is_good()
        ).drop("values")
        if metrics["not_loaded"]:
            valid_df = anti_join(
                valid_df, outcomes_df.filter(F.col("status") != LOADED), ["file_path"]
            )
            invalid_df = semi_join(invalid_df, recorded.rows, ["file_path"])
        rejected = step.append(f"{target.table}_rejected", invalid_df)
        line_key = ["file_path", "line_no"]
        loaded = target.append(step, valid_df.select(*line_key, "values.*"), line_key)
        (expected_rejected,) = recorded.rows.agg(
            F.zeroifnull(F.sum("bad_lines"))
        ).first()
        if (loaded.count, rejected.count) != (metrics["to_load"], expected_rejected):
            raise ValueError(
                f"not all of the {metrics['lines']} lines read are accounted for"
            )
        step.notes.update(
            files=recorded.count,
            lines=metrics["lines"],
            imported=loaded.count,
            rejected=rejected.count,
        )
    return LoadResult(loaded.rows, outcomes_df.drop("version"))


def load_lines(
    store: Store, uploads: Uploads, parse: Callable[[Uploads], DataFrame], table: str
) -> DataFrame:
    """Parse new files with `parse`, append the resulting rows to `table`, and return them."""
    with store.step(store.fresh_name(f"load/{table}")) as step:
        history_df = step.read_exclusively(f"{table}_files", _OUTCOME_SCHEMA)
        new_uploads = uploads.skipping(history_df.filter(F.col("status") == LOADED))
        loaded = step.append(table, parse(new_uploads))
        outcomes_df = _with_unreadable_files(
            new_uploads.paths().withColumn("status", F.lit(LOADED)), new_uploads
        )
        recorded = step.append(
            f"{table}_files",
            _get_unrecorded_outcomes(outcomes_df, history_df, "file_path", "status"),
        )
        step.notes.update(files=recorded.count, imported=loaded.count)
    return loaded.rows


def _compute_file_outcomes(
    uploads: Uploads, checked_df: DataFrame, max_errors: int | None
) -> DataFrame:
    file_stats_df = checked_df.groupBy("file_path").agg(
        F.count_if(is_good()).alias("good_lines"),
        F.count_if(~is_good()).alias("bad_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("version"),
    )
    is_loaded = F.lit(True) if max_errors is None else F.col("bad_lines") <= max_errors
    return (
        uploads.paths()
        .join(file_stats_df, "file_path", "left")
        .fillna(0)
        .withColumn("status", F.when(is_loaded, LOADED).otherwise(FAILED))
        .withColumn("loaded_rows", F.when(is_loaded, F.col("good_lines")).otherwise(0))
    )


def _with_unreadable_files(outcomes_df: DataFrame, uploads: Uploads) -> DataFrame:
    unreadable_df = uploads.unreadable()
    if unreadable_df is None:
        return outcomes_df
    return outcomes_df.unionByName(
        unreadable_df.withColumn("status", F.lit(SKIPPED)), allowMissingColumns=True
    ).fillna(0)


def _get_unrecorded_outcomes(
    outcomes_df: DataFrame, history_df: DataFrame, *join_keys: str
) -> DataFrame:
    return outcomes_df.join(history_df, list(join_keys), "left_anti").select(
        outcomes_df.columns
    )
