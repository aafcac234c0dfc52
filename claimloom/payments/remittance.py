"""Generate remittance files listing provider payments and adjustments for each payment partner.

Each file is an X12 835-style interchange with one transaction set per provider. Amounts are rounded to cents per
service line, so lines, claims and sets balance exactly. A ledger tracks the amounts remitted for each line, and each
run remits only the delta. Postings and reversals are therefore remitted exactly once, even if they arrive late.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.text import count_occurrences
from claimloom.operators.grouping import aggregate_by, repartition_by_key
from claimloom.operators.joins import join_skewed
from claimloom.operators.pages import concat_page_text, with_page_number
from claimloom.payments.payees import with_payee
from claimloom.payments.totals import compute_line_payments
from claimloom.plans.lineage import materialize
from claimloom.plans.run import RunContext
from claimloom.plans.sizing import estimate_task_count
from claimloom.sources.exports import write_documents
from claimloom.sources.store import Store
from claimloom.sources.tables import Tables

# Claims with no known payment partner are paid directly.
NO_PARTNER = "DIRECT"
LEDGER_TABLE = "remitted_service"
REGISTER_TABLE = "remittance_register"
# The X12 835 limit on service lines per claim payment, and its recommended maximum of claim payments per file.
LINES_PER_CLAIM_PAYMENT = 999
PAYMENTS_PER_FILE = 10_000

_MONEY_TYPE = "decimal(28,2)"
_POSTED_AMOUNT_COLUMNS = {
    "paid": "net_payment",
    "member": "total_member_responsibility",
    "deductible": "deductible_amount",
    "copay": "copay_amount",
}
_AMOUNT_COLUMNS = {"billed": "billed_amount", **_POSTED_AMOUNT_COLUMNS}
_SERVICE_KEYS = ("claim_id", "claim_procedure_id", "procedure_code")
_FILE_KEYS = ("recipient", "file_no")


def write_remittances(
    store: Store,
    run: RunContext,
    payer: str,
    payments_per_file: int = PAYMENTS_PER_FILE,
) -> DataFrame:
    """Write remittance files for all unremitted amounts and return this run's register rows.

    The files, ledger and register are committed together. Rerunning with the same run time writes nothing.
    """
    step_name = f"remittances/{run.id}"
    if step_name not in store.finished:
        with store.step(step_name) as step:
            posted_lines = _get_posted_services(store)
            new_entries = step.append(
                LEDGER_TABLE,
                _get_unremitted_lines(
                    posted_lines,
                    step.read_exclusively(LEDGER_TABLE, posted_lines.schema),
                    store,
                ),
            )
            payments = materialize(
                _build_claim_payments(new_entries.rows, store), "claim-payments"
            )
            payments = with_page_number(
                payments,
                "file_no",
                ["recipient"],
                ["payee", "first_line"],
                payments_per_file,
            )
            remittances = materialize(
                _add_envelope_segments(payments, run, payer, len(store.finished) + 1),
                "remittances",
            )
            file_name = F.format_string("part-%05d.835", "file_no")
            write_documents(
                remittances,
                step.export_path(f"remittance_{run.id}"),
                "recipient",
                file_name,
                "place",
            )
            step.notes.update(
                service_lines=new_entries.count,
                files=step.append(
                    REGISTER_TABLE, _build_remittance_register(remittances, run)
                ).count,
            )
    return store[REGISTER_TABLE].filter(F.col("run_id") == run.id)


def _get_posted_services(tables: Tables) -> DataFrame:
    payments = compute_line_payments(
        tables["result_amount"], tuple(_POSTED_AMOUNT_COLUMNS.values())
    )
    rounded_amounts = [
        F.zeroifnull(column).cast(_MONEY_TYPE).alias(name)
        for name, column in _AMOUNT_COLUMNS.items()
    ]
    return (
        tables["claim_line"]
        .join(payments, "claim_procedure_id")
        .select(*_SERVICE_KEYS, *rounded_amounts)
    )


def _get_unremitted_lines(
    posted_lines: DataFrame, ledger: DataFrame, tables: Tables
) -> DataFrame:
    """Return the deltas for new and changed lines of existing claims that are paid or were previously remitted."""
    ledger_offsets = ledger.select(
        *_SERVICE_KEYS,
        *((-F.col(name)).alias(name) for name in _AMOUNT_COLUMNS),
        F.lit(True).alias("old"),
    )
    # When the ledger is empty, this matches the existing partitioning of the posted lines and avoids a shuffle.
    num_partitions = estimate_task_count(
        tables["result_amount"].filter("active"), ledger
    )
    deltas = materialize(
        repartition_by_key(
            posted_lines.withColumn("old", F.lit(False)).unionByName(ledger_offsets),
            "claim_procedure_id",
            num_partitions,
        )
        .groupBy(*_SERVICE_KEYS)
        .agg(
            *(F.sum(name).cast(_MONEY_TYPE).alias(name) for name in _AMOUNT_COLUMNS),
            F.bool_or("old").alias("old"),
        ),
        "differences",
    )
    remittable_claims = aggregate_by(
        deltas,
        "claim_id",
        (F.bool_or("old") | (F.sum("paid") > 0)).alias("is_remittable"),
    )
    remittable_claims = remittable_claims.filter("is_remittable").join(
        tables["claim"], "claim_id", "left_semi"
    )
    changed_lines = deltas.filter(
        ~F.col("old") | F.exists(F.array(*_AMOUNT_COLUMNS), lambda amount: amount != 0)
    )
    return join_skewed(
        changed_lines,
        remittable_claims,
        ["claim_id"],
        "left_semi",
        "claim_procedure_id",
    ).select(posted_lines.columns)


def _build_claim_payments(service_lines: DataFrame, tables: Tables) -> DataFrame:
    """Build one row per claim payment with its totals, segment `text`, payee and recipient."""
    billed = F.col("billed")
    paid = F.col("paid")
    member = F.col("member")
    # Adjustment group and reason codes: charge exceeds the contracted rate, deductible, coinsurance and copay.
    adjustments = {
        ("CO", "45"): billed - paid - member,
        ("PR", "1"): F.col("deductible"),
        ("PR", "2"): member - F.col("deductible") - F.col("copay"),
        ("PR", "3"): F.col("copay"),
    }
    service_segments = F.concat_ws(
        "",
        _format_segment(
            "SVC",
            F.concat(F.lit("HC:"), _sanitize_text(F.col("procedure_code"))),
            billed,
            paid,
        ),
        *(
            F.when(amount != 0, _format_segment("CAS", *codes, amount))
            for codes, amount in adjustments.items()
        ),
        _format_segment("REF", "6R", F.col("claim_procedure_id")),
    )
    payments = (
        with_page_number(
            service_lines,
            "split_no",
            ["claim_id"],
            ["claim_procedure_id"],
            LINES_PER_CLAIM_PAYMENT,
        )
        .groupBy("claim_id", "split_no")
        .agg(
            F.min(F.struct("claim_id", "claim_procedure_id")).alias("first_line"),
            F.count("*").alias("service_lines"),
            *(F.sum(amount).alias(amount) for amount in ("billed", "paid", "member")),
            concat_page_text(service_segments, ["claim_procedure_id"]).alias("text"),
        )
    )
    claims = (
        tables["claim"]
        .select("claim_id", "claim_ud")
        .join(service_lines.select("claim_id").distinct(), "claim_id")
    )
    # Claim status codes: 22 for a reversal, 1 for a payment.
    status = F.when(paid < 0, "22").otherwise("1")
    claim_header = _format_segment(
        "CLP",
        _sanitize_text(F.col("claim_ud")),
        status,
        billed,
        paid,
        member,
        "12",
        F.col("claim_id"),
    )
    payments = materialize(payments, "claim-payments")
    return join_skewed(
        payments, with_payee(claims, tables), ["claim_id"], spread_by="split_no"
    ).withColumns(
        {
            "text": F.concat(claim_header, "text"),
            "payee": F.col("provider.provider_id"),
            "recipient": F.coalesce(
                F.col("partner.partner_id").cast("string"), F.lit(NO_PARTNER)
            ),
        }
    )


def _add_envelope_segments(
    payments: DataFrame, run: RunContext, payer: str, run_no: int
) -> DataFrame:
    """Number the payments in each file (`place`) and wrap each transaction set and file in a header and trailer.

    Window partition sizes are bounded by the number of payments per file.
    """
    file_window = Window.partitionBy(*_FILE_KEYS)
    set_window = Window.partitionBy(*_FILE_KEYS, "payee")
    position = F.col("place")
    set_no = F.format_string("%04d", "set_no")
    numbered_payments = payments.withColumns(
        {
            "place": F.row_number().over(file_window.orderBy("payee", "first_line")),
            "set_no": F.dense_rank().over(file_window.orderBy("payee")),
        }
    )
    total_paid = F.sum("paid").over(set_window)
    run_date = f"{run.at:%Y%m%d}"
    run_time = f"{run.at:%H%M}"
    sender = _sanitize_text(F.lit(payer))
    receiver = _sanitize_text(F.coalesce("partner.interchange_id", "recipient"))
    control_number = F.format_string(
        "%09d", F.pmod(F.col("file_no") * 10**5 + run_no, F.lit(10**9))
    )

    def get_provider_fields(*columns: str) -> list[Column]:
        return [_sanitize_text(F.col("provider")[column]) for column in columns]

    file_header = F.concat(
        _format_segment(
            *(
                "ISA",
                "00",
                " " * 10,
                "00",
                " " * 10,
                "ZZ",
                F.rpad(sender, 15, " "),
                "ZZ",
                F.rpad(receiver, 15, " "),
            ),
            *(run_date[2:], run_time, "^", "00501", control_number, "0", "P", ":"),
        ),
        _format_segment(
            "GS", "HP", sender, receiver, run_date, run_time, "1", "X", "005010X221A1"
        ),
    )
    set_header = [
        _format_segment("ST", "835", set_no),
        _format_segment(
            "BPR",
            "I",
            F.abs(total_paid),
            F.when(total_paid < 0, "D").otherwise("C"),
            "CHK",
            *[""] * 11,
            run_date,
        ),
        _format_segment(
            "TRN", "1", F.concat_ws("-", F.lit(run.id), *_FILE_KEYS, "set_no")
        ),
        _format_segment("DTM", "405", run_date),
        _format_segment("N1", "PR", sender),
        _format_segment(
            "N1",
            "PE",
            *get_provider_fields("provider_name"),
            "XX",
            *get_provider_fields("provider_number"),
        ),
        _format_segment("N3", *get_provider_fields("street")),
        _format_segment("N4", *get_provider_fields("city", "state", "postal_code")),
        _format_segment("REF", "TJ", *get_provider_fields("tax_id")),
        _format_segment("LX", "1"),
    ]
    segment_count = (
        F.sum(count_occurrences(F.col("text"), "~")).over(set_window)
        + len(set_header)
        + 1
    )
    file_trailer = F.concat(
        _format_segment("GE", F.col("set_no"), "1"),
        _format_segment("IEA", "1", control_number),
    )
    text = F.concat_ws(
        "",
        F.when(position == 1, file_header),
        F.when(position == F.min(position).over(set_window), F.concat(*set_header)),
        "text",
        F.when(
            position == F.max(position).over(set_window),
            _format_segment("SE", segment_count, set_no),
        ),
        F.when(position == F.max(position).over(file_window), file_trailer),
    )
    return numbered_payments.select(
        *_FILE_KEYS,
        "place",
        "set_no",
        "service_lines",
        "billed",
        "paid",
        text.alias("text"),
    )


def _build_remittance_register(remittances: DataFrame, run: RunContext) -> DataFrame:
    return remittances.groupBy(F.lit(run.id).alias("run_id"), *_FILE_KEYS).agg(
        F.max("set_no").alias("payees"),
        F.count("*").alias("claim_payments"),
        F.sum("service_lines").alias("service_lines"),
        F.sum("billed").alias("billed_amount"),
        F.sum("paid").alias("paid_amount"),
    )


def _format_segment(*elements: Column | str) -> Column:
    return F.concat(
        F.concat_ws("*", *(F.lit(element).cast("string") for element in elements)),
        F.lit("~\n"),
    )


def _sanitize_text(text: Column) -> Column:
    """Replace delimiters and control characters with spaces, since X12 cannot escape them."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[*~:^\p{Cntrl}]", " ")
