"""Bulk export of benefit extracts: one formatted CSV of postings per claim."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.csv_format import LINE_END, csv_header, csv_line
from claimloom.operators.changes import semi_join
from claimloom.operators.joins import join_skewed
from claimloom.operators.pages import with_page_number
from claimloom.plans.lineage import materialize
from claimloom.sources.exports import write_documents
from claimloom.sources.store import Store
from claimloom.sources.tables import Tables

EXTRACT_EXPORT = "benefit_extract"
MISSING_CLAIMS_OUTPUT = "benefit_extract_missing"
POSTING_ID_COLUMN = "adjudication_result_amount_id"
ROWS_PER_PART = 500_000


def get_benefit_postings(tables: Tables, claim_numbers: DataFrame) -> DataFrame:
    """Return all postings, active or inactive, for claims whose `claim_ud` is in `claim_numbers`.

    The claim lines are materialized to give Spark accurate size statistics. For a short list of claims, the amount
    table is then scanned without a shuffle.
    """
    claims = semi_join(
        tables["claim"].select("claim_id", "claim_ud"), claim_numbers, ["claim_ud"]
    )
    lines = join_skewed(
        tables["claim_line"], claims, ["claim_id"], spread_by="claim_procedure_id"
    )
    lines = materialize(lines, "lines")
    return join_skewed(
        tables["result_amount"],
        lines,
        ["claim_procedure_id"],
        spread_by=POSTING_ID_COLUMN,
    ).select(
        POSTING_ID_COLUMN,
        "claim_ud",
        "claim_line_sequence",
        "procedure_code",
        "billed_amount",
        "contract_amount",
        "total_member_responsibility",
        "net_payment",
        "is_capitated",
        "active",
        "modified_user_name",
    )


def export_extracts(
    store: Store,
    df: DataFrame,
    claim_numbers: DataFrame,
    id_col: str = POSTING_ID_COLUMN,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Write one CSV folder per `claim_ud` in `df`, overwriting previous extracts, and return the CSV lines.

    `df` may have any columns; all are exported except `id_col`, the sort key. Each CSV is split into numbered parts
    of `rows_per_part` rows so that large claims are written in parallel. Only the first part has a header, so
    concatenating the parts in file name order gives the same CSV regardless of the part count. Any `claim_numbers`
    without matching rows are recorded in a separate table.
    """
    fields = [field for field in df.schema if field.name != id_col]
    with store.step(store.fresh_name("extracts")) as step:
        csv_lines = materialize(
            df.select(id_col, "claim_ud", csv_line(fields).alias("csv_line")),
            "extract-lines",
        )
        matched_claims = csv_lines.select("claim_ud").distinct()
        headers = matched_claims.withColumns(
            {"part": F.lit(1), "csv_line": F.lit(csv_header(fields))}
        )
        export_df = with_page_number(
            csv_lines, "part", ["claim_ud"], [id_col], rows_per_part
        )
        export_df = export_df.unionByName(headers, allowMissingColumns=True)
        export_df = export_df.withColumn("text", F.concat("csv_line", F.lit(LINE_END)))
        file_name = F.format_string("part-%08d.csv", "part")
        write_documents(
            export_df, step.export_path(EXTRACT_EXPORT), "claim_ud", file_name, id_col
        )
        missing_claims = claim_numbers.join(matched_claims, "claim_ud", "left_anti")
        step.notes["numbers_without_rows"] = step.rewrite(
            MISSING_CLAIMS_OUTPUT, missing_claims
        ).count
    return csv_lines
