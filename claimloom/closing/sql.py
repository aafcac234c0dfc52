"""DuckDB reference query for the control totals with default settings.

It shares no code with the Spark implementation, and the tests compare their results.
"""

from claimloom.reconciliation.sql import (
    LINE_MISMATCHES,
    LINE_MISMATCHES_AFTER_REPAIR,
    NEW_WORKLIST_ROWS,
    OVERRIDES_REPAIRED_BY_LINE,
)
from claimloom.uploads.sql import AMOUNT_VIOLATIONS, POSTINGS_WITHOUT_IDS

CONTROL_TOTALS = f"""
WITH loaded AS MATERIALIZED (
    {POSTINGS_WITHOUT_IDS}
    WHERE file_path NOT IN (
        SELECT file_path FROM ({AMOUNT_VIOLATIONS}) GROUP BY ALL HAVING count(DISTINCT line_no) > 10)
),
postings AS (
    SELECT is_old, if(active AND claim_procedure_id IN (
        SELECT claim_procedure_id FROM claim_line SEMI JOIN claim USING (claim_id)), net_payment, 0) AS paid
    FROM (SELECT true AS is_old, claim_procedure_id, active, net_payment FROM result_amount
        UNION ALL SELECT false, claim_procedure_id, active, net_payment FROM loaded)
),
logged AS MATERIALIZED (
    SELECT true AS is_old, * FROM mismatch_worklist UNION ALL SELECT false, * FROM ({NEW_WORKLIST_ROWS})
),
figures(figure, before_run, after_run) AS (
    SELECT 'net_payment', sum(paid) FILTER (is_old), sum(paid) FROM postings
    UNION ALL SELECT 'amount_rows', count(*) FILTER (is_old), count(*) FROM postings
    UNION ALL SELECT 'override_rows', count(*), (SELECT count(*) FROM ({OVERRIDES_REPAIRED_BY_LINE}))
        FROM result_override
    UNION ALL SELECT 'worklist_rows', count(*) FILTER (is_old), count(*) FROM logged
    UNION ALL SELECT 'pending_mismatches', count(*), 0 FROM mismatch_worklist WHERE to_process
    UNION ALL SELECT 'logged_today', count(*) FILTER (is_old), count(*) FROM logged
        WHERE created_date >= TIMESTAMP '2025-10-31'
    UNION ALL SELECT 'mismatched_keys', count(*), (SELECT count(*) FROM ({LINE_MISMATCHES_AFTER_REPAIR}))
        FROM ({LINE_MISMATCHES})
    UNION ALL SELECT 'pending_negate', count(*), count(*) FILTER (batch_id IS NULL OR claim_id IS NULL)
        FROM batch_worklist WHERE to_negate
    UNION ALL SELECT 'pending_clear', count(*),
        count(*) FILTER (batch_id IS NULL OR new_claim_id IS NULL OR to_adjudicate IS NOT true)
        FROM batch_worklist WHERE to_clear
    UNION ALL SELECT 'pending_adjudicate', count(*), count(*) FILTER (batch_id IS NULL OR new_claim_id IS NULL)
        FROM batch_worklist WHERE to_adjudicate
)
SELECT figure, coalesce(before_run, 0)::DECIMAL(38, 4) AS before_run,
    coalesce(after_run, 0)::DECIMAL(38, 4) AS after_run
FROM figures"""
