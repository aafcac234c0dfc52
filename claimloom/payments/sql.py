"""DuckDB reference SQL for the payment queries with their default settings.

These statements share no code with the Spark implementations, and the tests compare their results.
"""

from claimloom.sources.schemas import MEASURES
from claimloom.uploads.sql import REQUESTED_NUMBERS

STATEMENT_TOTALS = """
SELECT claim_id, claim_ud, coalesce(lines, 0) AS lines, coalesce(billed, 0) AS billed_amount,
    coalesce(postings, 0) AS postings, coalesce(allowed, 0) AS contract_amount,
    coalesce(owed, 0) AS total_member_responsibility, coalesce(paid, 0) AS net_payment
FROM claim
LEFT JOIN (SELECT claim_id, count(*) AS lines, sum(billed_amount) AS billed FROM claim_line GROUP BY ALL)
    USING (claim_id)
LEFT JOIN (
    SELECT claim_id, count(*) AS postings, sum(contract_amount) AS allowed,
        sum(total_member_responsibility) AS owed, sum(net_payment) AS paid
    FROM result_amount JOIN claim_line USING (claim_procedure_id) WHERE active GROUP BY ALL
) USING (claim_id)"""

MONTHLY_ROLLUP = """
SELECT (3 - grouping(posting_month) - grouping(repriced_network) - grouping(is_capitated))::INT AS depth,
    posting_month, repriced_network, is_capitated, count(*) AS postings,
    coalesce(sum(contract_amount), 0) AS contract_amount, coalesce(sum(net_payment), 0) AS net_payment
FROM (SELECT *, date_trunc('month', created_date)::DATE AS posting_month FROM result_amount WHERE active)
LEFT JOIN claim_line USING (claim_procedure_id)
LEFT JOIN claim USING (claim_id)
GROUP BY ROLLUP (posting_month, repriced_network, is_capitated)
HAVING count(*) > 0"""

UNBALANCED_REVERSALS = """
SELECT claim_procedure_id, claim_id, coalesce(sum(net_payment) FILTER (net_payment > 0), 0) AS paid,
    coalesce(sum(net_payment) FILTER (net_payment < 0), 0) AS reversed, sum(net_payment) AS balance
FROM claim_line JOIN result_amount USING (claim_procedure_id)
WHERE is_negated AND active
GROUP BY ALL HAVING sum(net_payment) <> 0"""

FAMILY_TOTALS = """
WITH RECURSIVE links AS (
    SELECT claim_id AS a, new_claim_id AS b FROM batch_worklist WHERE claim_id <> new_claim_id
    UNION
    SELECT new_claim_id, claim_id FROM batch_worklist WHERE claim_id <> new_claim_id
),
reachable(origin, claim_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reachable JOIN links ON a = claim_id WHERE b > origin
),
payments AS (
    SELECT claim_id, sum(net_payment) AS paid
    FROM claim_line JOIN result_amount USING (claim_procedure_id) WHERE active GROUP BY ALL
)
SELECT family_id, count(*) AS claims, count(*) FILTER (paid > 0) AS paid_claims, coalesce(sum(paid), 0) AS net_payment
FROM (SELECT claim_id, min(origin) AS family_id FROM reachable GROUP BY ALL) LEFT JOIN payments USING (claim_id)
GROUP BY ALL"""


def _format_money_sql(column: str) -> str:
    cents = f"round({column}::DECIMAL(30, 4) * 100)::BIGINT"
    return f"if({cents} < 0, '-', '') || format('{{:,}}.{{:02d}}', abs({cents}) // 100, abs({cents}) % 100)"


def _csv_line_sql(*fields: str) -> str:
    quoted = [
        f"""'"' || replace(coalesce(({field})::VARCHAR, ''), '"', '""') || '"'"""
        for field in fields
    ]
    return f"concat_ws(',', {', '.join(quoted)})"


_FLAG_COLUMNS = ("is_capitated::INT", "active::INT")
_EXTRACT_AMOUNTS = map(
    _format_money_sql,
    ("billed_amount", "contract_amount", "total_member_responsibility", "net_payment"),
)
_EXTRACT_LINE = _csv_line_sql(
    "claim_ud",
    "claim_line_sequence",
    "procedure_code",
    *_EXTRACT_AMOUNTS,
    *_FLAG_COLUMNS,
    "a.modified_user_name",
)

BENEFIT_EXTRACT_LINES = f"""
SELECT adjudication_result_amount_id, claim_ud, {_EXTRACT_LINE} AS csv_line
FROM result_amount a JOIN claim_line USING (claim_procedure_id) JOIN claim USING (claim_id)
WHERE claim_ud IN ({REQUESTED_NUMBERS})"""

_POSTING_KEYS = (
    "adjudication_result_amount_id",
    "claim_procedure_id",
    "plan_iteration_index",
)
_AMOUNT_LINE = _csv_line_sql(
    *_POSTING_KEYS,
    *map(_format_money_sql, MEASURES),
    *_FLAG_COLUMNS,
    "created_user_name",
    "modified_user_name",
)

FORMATTED_AMOUNT_LINES = f"SELECT adjudication_result_amount_id, {_AMOUNT_LINE} AS csv_line FROM result_amount"

_BALANCED_COLUMNS = "contract_amount copay_amount deductible_amount coinsurance_amount total_member_responsibility net_payment"

CORRECTIONS_WITHOUT_IDS = f"""
SELECT claim_procedure_id, plan_iteration_index,
    {", ".join(f"(-coalesce(sum({name}), 0))::DECIMAL(19, 4) AS {name}" for name in _BALANCED_COLUMNS.split())},
    true AS active, 'svc' AS created_user_name, TIMESTAMP '2025-10-31 18:00:00' AS created_date,
    'svc' AS modified_user_name, TIMESTAMP '2025-10-31 18:00:00' AS modified_date
FROM result_amount a JOIN claim_line USING (claim_procedure_id)
WHERE a.active AND is_negated
GROUP BY 1, 2
HAVING greatest({", ".join(f"abs(sum(a.{name}))" for name in _BALANCED_COLUMNS.split())}) BETWEEN 0.0001 AND {"9" * 15}.9999"""
