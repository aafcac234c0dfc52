"""DuckDB reference SQL for the worklist queries with their default settings.

These statements share no code with the Spark implementations, and the tests compare the results of both.
"""

from claimloom.uploads.sql import REQUESTED_NUMBERS

_RUN_TIME = "TIMESTAMP '2025-10-31 18:00:00'"

WORKLIST_ACTIONS = """(
    SELECT work_id, batch_id, 1 AS stage, 'negate' AS action, claim_id AS original_id, claim_id,
        'primary' AS destination, to_negate AS flag, to_negate AS guard, negate_time AS done_at
    FROM batch_worklist
    UNION ALL
    SELECT work_id, batch_id, 2, 'clear', claim_id, new_claim_id, 'batch', to_clear, to_adjudicate, clear_time
    FROM batch_worklist
    UNION ALL
    SELECT work_id, batch_id, 3, 'adjudicate', claim_id, new_claim_id, 'batch', to_adjudicate, to_adjudicate,
        adjudicate_time
    FROM batch_worklist
)"""


def _command_body_sql(
    root_expr: str, claim_id_expr: str, extra_xml_expr: str, username: str
) -> str:
    return f"""format(
        '<?xml version="1.0"?><{{0}} xmlns="urn:example:claims"><InternalId>{{1}}</InternalId>{{2}}'
        || '<SecurityUserCredential>{{3}}</SecurityUserCredential><Username>{{3}}</Username>'
        || '<SendResponse>false</SendResponse></{{0}}>', {root_expr}, {claim_id_expr}, {extra_xml_expr}, '{username}')"""


MISMATCH_CLEAR_COMMANDS = f"""
SELECT claim_id, 'clear' AS action, 'primary' AS destination,
    {_command_body_sql("'ClearClaimFromAdjudication'", "claim_id", "''", "svc")} AS body
FROM mismatch_worklist WHERE to_process"""

_XML_ROOT_ELEMENT = "CASE stage WHEN 1 THEN 'NegateClaim' WHEN 2 THEN 'ClearClaimFromAdjudication' ELSE 'AdjudicateClaim' END"

COMMAND_BODIES = f"""
SELECT work_id, action, original_id AS claim_id,
    {_command_body_sql(_XML_ROOT_ELEMENT, "original_id", "if(stage = 1, '<Procedures></Procedures>', '')", "audit &amp; appeals")} AS body
FROM {WORKLIST_ACTIONS} WHERE flag AND original_id IS NOT NULL"""

ROWS_TO_ADJUDICATE = """
SELECT batch_id, work_id, new_claim_id AS claim_id
FROM batch_worklist WHERE to_adjudicate AND batch_id IS NOT NULL AND new_claim_id IS NOT NULL"""

BATCH_COMMANDS = f"""
SELECT batch_id, stage, row_number() OVER (PARTITION BY batch_id, stage ORDER BY work_id) AS seq, action, work_id,
    claim_id, destination
FROM {WORKLIST_ACTIONS} WHERE flag AND batch_id IS NOT NULL AND claim_id IS NOT NULL"""

WORKLIST_AFTER_LIMITED_RUN = f"""
WITH sent AS (
    FROM {WORKLIST_ACTIONS} WHERE flag
    QUALIFY row_number() OVER (PARTITION BY batch_id, stage ORDER BY work_id) <= 10
),
acknowledged AS (
    SELECT work_id, bool_or(stage = 1) AS negated, bool_or(stage = 2) AS cleared, bool_or(stage = 3) AS adjudicated
    FROM {WORKLIST_ACTIONS} SEMI JOIN sent USING (batch_id, stage, original_id)
    WHERE guard GROUP BY work_id
)
SELECT work_id, batch_id, claim_id, new_claim_id,
    if(negated, false, to_negate) AS to_negate, if(cleared, false, to_clear) AS to_clear,
    if(adjudicated, false, to_adjudicate) AS to_adjudicate,
    if(negated, {_RUN_TIME}, negate_time) AS negate_time, if(cleared, {_RUN_TIME}, clear_time) AS clear_time,
    if(adjudicated, {_RUN_TIME}, adjudicate_time) AS adjudicate_time
FROM batch_worklist LEFT JOIN acknowledged USING (work_id)"""

ADJUDICATE_ALL_SUMMARY = """
WITH judged AS (
    SELECT *, to_adjudicate IS TRUE AND EXISTS (
        FROM batch_worklist o WHERE o.batch_id = w.batch_id AND o.new_claim_id = w.new_claim_id AND o.to_clear
    ) AS cleared
    FROM batch_worklist w WHERE batch_id IS NOT NULL
)
SELECT batch_id, 'clear' AS action, 'stage-primary' AS destination, count(new_claim_id) FILTER (to_clear) AS commands,
    count(*) FILTER (cleared) AS acknowledged, count(*) FILTER (to_clear AND NOT cleared) AS still_pending
FROM judged GROUP BY batch_id
UNION ALL
SELECT batch_id, 'adjudicate_all', 'stage-primary', 1, count(new_claim_id) FILTER (to_adjudicate),
    count(*) FILTER (to_adjudicate AND new_claim_id IS NULL)
FROM judged GROUP BY batch_id"""

ENQUEUED_BATCH = f"""
SELECT row_number() OVER (ORDER BY claim_id) + (SELECT coalesce(max(work_id), 0) FROM batch_worklist) AS work_id,
    (SELECT coalesce(max(batch_id), 0) + 1 FROM batch_worklist) AS batch_id, claim_id, NULL::BIGINT AS new_claim_id,
    false AS to_negate, true AS to_clear, true AS to_adjudicate,
    NULL::TIMESTAMP AS negate_time, NULL::TIMESTAMP AS clear_time, NULL::TIMESTAMP AS adjudicate_time
FROM claim c
WHERE claim_ud IN ({REQUESTED_NUMBERS})
    AND NOT EXISTS (FROM batch_worklist w WHERE w.claim_id = c.claim_id AND (w.to_clear OR w.to_adjudicate))"""

PROGRESS_BY_BATCH = f"""
SELECT batch_id, action, count(*) FILTER (flag) AS pending, count(done_at) AS done, min(done_at) AS first_done,
    max(done_at) AS last_done, count(*) FILTER (flag AND claim_id IS NULL) AS missing_id,
    count(*) FILTER (flag AND action = 'clear' AND guard IS NOT TRUE) AS unguarded
FROM {WORKLIST_ACTIONS} GROUP BY ALL"""

FINAL_CLAIMS = """
WITH RECURSIVE successors AS (
    SELECT claim_id, arg_max(new_claim_id, work_id) AS successor_id
    FROM batch_worklist WHERE claim_id <> new_claim_id GROUP BY claim_id
),
walks AS (
    SELECT claim_id, successor_id AS reached, [claim_id] AS passed FROM successors
    UNION ALL
    SELECT w.claim_id, s.successor_id, list_append(passed, reached)
    FROM walks w JOIN successors s ON s.claim_id = w.reached
    WHERE NOT list_contains(passed, reached)
)
SELECT claim_id, successor_id, reached AS final_claim_id, len(passed) AS hops, reached IS NULL AS loops
FROM successors LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT claim_id FROM successors)) USING (claim_id)"""

MISMATCH_STREAKS = """
WITH logged AS (
    SELECT claim_id, created_date::DATE AS logged_day, count(*) AS row_count
    FROM mismatch_worklist WHERE created_date IS NOT NULL GROUP BY ALL
),
beginnings AS (
    SELECT claim_id, logged_day AS first_day FROM logged a
    WHERE NOT EXISTS (FROM logged b WHERE b.claim_id = a.claim_id AND b.logged_day = a.logged_day - 1)
)
SELECT l.claim_id, first_day, max(logged_day) AS last_day, count(*)::INT AS days,
    sum(row_count)::BIGINT AS worklist_rows
FROM logged l ASOF JOIN beginnings b ON b.claim_id = l.claim_id AND b.first_day <= l.logged_day
GROUP BY ALL HAVING count(*) >= 2"""

PENDING_BY_CLAIM = """
SELECT w.claim_id, count(*) AS pending_rows, min(created_date) AS oldest_created,
    (DATE '2025-10-31' - min(created_date)::DATE)::INT AS age_days,
    CASE WHEN c.claim_id IS NULL THEN 'unknown' WHEN adjudication_status_id = 4 THEN 'closed'
        WHEN adjudication_status_id = 15 THEN 'missing_information'
        WHEN adjudication_status_id IS NULL THEN 'no_status' ELSE 'open' END AS claim_state
FROM mismatch_worklist w LEFT JOIN claim c ON c.claim_id = w.claim_id
WHERE to_process GROUP BY ALL"""
