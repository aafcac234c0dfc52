"""DuckDB reference queries for the results of the streaming jobs after all input has been processed.

They share no code with the Spark plans, and the tests compare the two.
"""

from claimloom.journal.sql import COMMANDS
from claimloom.uploads.sql import LIST_MENTIONS
from claimloom.worklists.sql import WORKLIST_ACTIONS

DISPATCHED_BATCH_ROWS = f"""
SELECT work_id, action, stage, batch_id, claim_id, destination
FROM {WORKLIST_ACTIONS} WHERE flag AND claim_id IS NOT NULL"""

DAILY_CLEAR_COMMANDS = """
SELECT DISTINCT claim_id, created_date::DATE AS logged_day, 'clear' AS action, 'primary' AS destination
FROM mismatch_worklist WHERE to_process AND created_date IS NOT NULL"""

QUEUE_BACKLOG = """
WITH activity AS (
    SELECT server_id, action, time_bucket(to_seconds(if(action = 'clear', 60, 5)), ts) AS interval_start,
        count(*) FILTER (delta = 1) AS queued, count(*) FILTER (delta = -1) AS finished
    FROM (SELECT DISTINCT * FROM command_event WHERE abs(delta) = 1) GROUP BY ALL
)
SELECT *, (sum(queued - finished) OVER (PARTITION BY server_id, action ORDER BY interval_start))::BIGINT AS depth,
    depth <= 0 AS drained
FROM activity"""

STAGE_DURATIONS = """
SELECT batch_id, action, min(ts) AS started_at, max(ts) AS ended_at, count(*) FILTER (delta = 1) AS queued,
    count(*) FILTER (delta = -1) AS finished, epoch(max(ts) - min(ts)) AS stage_seconds,
    epoch(max(ts) - min(batch_began)) AS run_seconds, run_seconds > 7200 AS timed_out
FROM (SELECT DISTINCT *, min(ts) OVER (PARTITION BY batch_id) AS batch_began FROM command_event)
WHERE batch_id IS NOT NULL
GROUP BY 1, 2"""

TIMED_OUT_COMMANDS = f"""
SELECT command_id, action, batch_id, server_id, queued_at, queued_at + INTERVAL 120 MINUTES AS deadline
FROM {COMMANDS}
WHERE deadline < (SELECT max(ts) FROM command_event) AND coalesce(finished_at > deadline, true)"""

CLAIM_REQUESTS = f"""
SELECT value AS claim_ud, count(DISTINCT file_path) AS files, count(*) AS mentions,
    min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
    (SELECT count(*) FROM claim c WHERE c.claim_ud = value) AS claims
FROM ({LIST_MENTIONS}) GROUP BY value"""
