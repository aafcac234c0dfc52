"""DuckDB reference queries for the journal jobs with default settings.

They share no code with the Spark implementation, and the tests compare their results.
"""

from claimloom.scheduled_jobs.sql import FINISHED_RUNS
from claimloom.worklists.sql import WORKLIST_ACTIONS

COMMANDS = """(
    SELECT DISTINCT q.command_id, q.batch_id, q.action, q.server_id, q.ts AS queued_at, f.ts AS finished_at,
        try_cast(regexp_extract(q.body, '<InternalId>([0-9]{1,18})</InternalId>', 1) AS BIGINT) AS claim_id,
        date_diff('microsecond', q.ts, f.ts) / 1e6 AS latency
    FROM command_event q LEFT JOIN command_event f ON f.command_id = q.command_id AND f.delta = -1
    WHERE q.delta = 1
)"""


def _percentile(percent: int, condition: str = "true") -> str:
    rank = f"({percent} * count(*) FILTER ({condition}) + 99) // 100"
    return f"(list(latency ORDER BY latency) FILTER ({condition}))[{rank}]"


REPEATS = f"""
SELECT command_id, claim_id, action, queued_at, lag(command_id) OVER w AS previous_command_id
FROM {COMMANDS}
WHERE claim_id IS NOT NULL AND action <> 'adjudicate_all'
WINDOW w AS (PARTITION BY claim_id, action ORDER BY queued_at, command_id)
QUALIFY previous_command_id IS NOT NULL AND coalesce(lag(finished_at) OVER w > queued_at, true)"""

UNBACKED_ACKNOWLEDGEMENTS = f"""
SELECT work_id, action, batch_id, claim_id, if(count(command_id) = 0, 'never_queued', 'never_finished') AS problem
FROM {WORKLIST_ACTIONS} LEFT JOIN {COMMANDS} USING (batch_id, action, claim_id)
WHERE done_at IS NOT NULL
GROUP BY ALL HAVING count(finished_at) = 0"""

PREMATURE_ADJUDICATIONS = f"""
SELECT batch_id, claim_id, min(a.queued_at) AS adjudicate_queued_at, min(c.finished_at) AS clear_finished_at
FROM {COMMANDS} a JOIN {COMMANDS} c USING (batch_id, claim_id)
WHERE a.action = 'adjudicate' AND c.action = 'clear'
GROUP BY ALL HAVING coalesce(clear_finished_at > adjudicate_queued_at, true)"""

LATENCY_BY_HOUR_OF_DAY = f"""
SELECT action, batch_id IS NOT NULL AS is_batch, hour(queued_at)::INT AS hour_of_day, count(*) AS commands,
    avg(latency) AS mean_seconds, {_percentile(50)} AS p50_seconds, {_percentile(95)} AS p95_seconds,
    max(latency) AS max_seconds
FROM {COMMANDS} WHERE latency >= 0 GROUP BY 1, 2, 3"""

LATENCY_BY_SERVER_LOAD = f"""
SELECT action, running_jobs, count(*) AS commands, avg(latency) AS mean_seconds, {_percentile(50)} AS median_seconds
FROM (
    SELECT command_id, action, latency, count(job_id) AS running_jobs
    FROM {COMMANDS} LEFT JOIN {FINISHED_RUNS}
        ON originating_server_id = server_id AND began <= queued_at AND queued_at < ended
    WHERE latency >= 0 GROUP BY ALL)
GROUP BY 1, 2"""

_BEFORE = "queued_at < TIMESTAMP '2025-09-15'"
_AFTER = "queued_at >= TIMESTAMP '2025-09-15'"

LATENCY_AROUND_UPGRADE = f"""
SELECT server_id, action, count(*) FILTER ({_BEFORE}) AS commands_before, count(*) FILTER ({_AFTER}) AS commands_after,
    {_percentile(50, _BEFORE)} AS median_before, {_percentile(50, _AFTER)} AS median_after,
    median_after / nullif(median_before, 0) AS slowdown
FROM {COMMANDS} WHERE latency >= 0 GROUP BY 1, 2"""

INCIDENTS = f"""
WITH singles AS (
    SELECT date_trunc('hour', queued_at) AS clock_hour, server_id, coalesce(latency > 60, true) AS hangs
    FROM {COMMANDS} WHERE batch_id IS NULL
),
bad AS (SELECT clock_hour FROM singles GROUP BY clock_hour HAVING count(*) >= 5 AND avg(hangs::INT) >= 0.5),
beginnings AS (SELECT clock_hour AS started_at FROM bad WHERE clock_hour - INTERVAL 1 HOUR NOT IN (FROM bad))
SELECT started_at, max(clock_hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS commands,
    count(*) FILTER (hangs) AS hung, count(DISTINCT server_id) FILTER (hangs) AS servers
FROM singles JOIN bad USING (clock_hour) ASOF JOIN beginnings ON started_at <= clock_hour
GROUP BY started_at"""

DUE_STAGES = f"""
WITH commands AS (
    SELECT *, list_position(['negate', 'clear', 'adjudicate'], action) AS stage FROM {COMMANDS}
),
due AS (
    SELECT batch_id, stage, action, count(*) AS due
    FROM {WORKLIST_ACTIONS} ANTI JOIN commands USING (batch_id, action, claim_id)
    WHERE flag AND claim_id IS NOT NULL AND batch_id IS NOT NULL GROUP BY ALL
),
facts AS (
    SELECT *,
        (SELECT count(*) FROM commands c WHERE c.batch_id = d.batch_id AND c.stage < d.stage AND finished_at IS NULL)
            AS open_commands,
        (SELECT min(queued_at) FROM commands c WHERE c.batch_id = d.batch_id) AS started_at
    FROM due d
)
SELECT *, CASE WHEN open_commands > 0 AND started_at < TIMESTAMP '2025-10-31 16:00:00' THEN 'timed_out'
    WHEN open_commands > 0 OR stage > min(stage) OVER (PARTITION BY batch_id) THEN 'waiting' ELSE 'ready' END AS status
FROM facts"""

HOURLY_CONCURRENCY = """
WITH periods AS (
    SELECT DISTINCT replace(regexp_extract(body, '(?s)<Username>(.*?)</Username>', 1), '&amp;', '&') AS name,
        ts, ts + INTERVAL 30 MINUTE AS until
    FROM command_event WHERE delta = 1 AND batch_id IS NULL AND name <> ''
),
pieces AS (
    SELECT DISTINCT name, ts, until, opens,
        unnest([date_trunc('hour', ts), date_trunc('hour', until - INTERVAL 1 MICROSECOND)]) AS hour_start
    FROM (SELECT *, coalesce(ts > lag(until) OVER (PARTITION BY name ORDER BY ts), true) AS opens FROM periods)
),
levels AS (
    SELECT hour_start, moment, count(DISTINCT name) AS users
    FROM (SELECT DISTINCT hour_start, greatest(ts, hour_start) AS moment FROM pieces) JOIN pieces USING (hour_start)
    WHERE ts <= moment AND moment < until GROUP BY ALL
)
SELECT * FROM (
    SELECT hour_start, count(DISTINCT name) AS active_users,
        count(*) FILTER (opens AND ts >= hour_start) AS sessions_started
    FROM pieces GROUP BY ALL
) JOIN (
    SELECT hour_start, max(users) AS peak_users, first(moment ORDER BY users DESC, moment) AS peak_at
    FROM levels GROUP BY ALL
) USING (hour_start)"""
