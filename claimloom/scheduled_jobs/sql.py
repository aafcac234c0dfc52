"""DuckDB reference SQL for the scheduled job reports with their default settings.

These statements share no code with the Spark implementation, and the tests compare the results of the two.
"""


def _time(packed: str) -> str:
    is_valid = f"{packed} BETWEEN 0 AND 235959 AND {packed} % 10000 < 6000 AND {packed} % 100 < 60"
    return f"if({is_valid}, printf('%02d:%02d:%02d', {packed} // 10000, {packed} // 100 % 100, {packed} % 100), NULL)"


def _format_run_time_sql(prefix: str) -> str:
    parsed_date = f"if({prefix}_date BETWEEN 10000000 AND 99999999, try_strptime({prefix}_date::VARCHAR, '%Y%m%d'), NULL)"
    return f"if({prefix}_date = 0, 'Never', strftime({parsed_date}, '%Y-%m-%d ') || {_time(prefix + '_time')})"


def _target_database_filter(database_column: str) -> str:
    return f"coalesce({database_column}, '') IN ('', 'claims', 'intake', 'tools')"


JOB_LIST = "SELECT job_id, name AS job_name, enabled, description, date_created, date_modified FROM agent_job"

_DESCRIBED_JOBS = f"""(
    SELECT *, name AS job_name,
        if(len(steps) > 0,
            array_to_string(list_sort(list_distinct([coalesce(x.database_name, 'N/A') FOR x IN steps])), ', '),
            NULL) AS target_databases,
        if(s.schedule_id IS NULL, 'No Schedule', s.name) AS schedule_name,
        coalesce(MAP {{1: 'Enabled', 0: 'Disabled'}}[s.enabled], 'No Schedule') AS schedule_status,
        coalesce(MAP {{1: 'One time only', 4: 'Daily', 8: 'Weekly', 16: 'Monthly', 32: 'Monthly relative',
            64: 'When SQL Server Agent starts', 128: 'When computer is idle'}}[s.freq_type], 'Unknown') AS frequency,
        if(s.freq_type IN (4, 8, 16, 32),
            if(s.freq_interval BETWEEN 1 AND 10,
                ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Day', 'Weekdays',
                    'Weekend days'][s.freq_interval],
                s.freq_interval::VARCHAR),
            'N/A') AS frequency_interval,
        coalesce(MAP {{1: 'At the specified time', 2: 'Seconds', 4: 'Minutes', 8: 'Hours'}}[s.freq_subday_type], 'N/A')
            AS subday_type,
        if(s.freq_subday_type = 1, {_time("s.active_start_time")}, s.freq_subday_interval::VARCHAR)
            AS time_or_interval,
        {_format_run_time_sql("s.next_run")} AS next_run
    FROM agent_job LEFT JOIN (SELECT job_id, unnest(schedules) AS s FROM agent_job) USING (job_id)
)"""

CATALOG = f"""
SELECT DISTINCT job_id, job_name, enabled, description, strftime(date_created, '%Y-%m-%d %H:%M:%S') AS date_created,
    strftime(date_modified, '%Y-%m-%d %H:%M:%S') AS date_modified, category_name, target_databases, schedule_name,
    schedule_status, frequency, time_or_interval, next_run
FROM {_DESCRIBED_JOBS}
WHERE coalesce(list_bool_or([{_target_database_filter("x.database_name")} FOR x IN steps]), true)"""

DETAILED_CATALOG = f"""
SELECT DISTINCT job_id, job_name, enabled, description, date_created, date_modified, version_number, start_step_id,
    category_id, category_name, owner_sid, COLUMNS('^notify_'), delete_level, originating_server_id,
    master_server_id, target_databases, schedule_name, schedule_status, frequency, frequency_interval, subday_type,
    time_or_interval, next_run
FROM {_DESCRIBED_JOBS}"""

STEP_LIST = f"""
SELECT * EXCLUDE (last_run_date, last_run_time, last_run_duration), {_format_run_time_sql("last_run")} AS last_run,
    last_run_duration
FROM (SELECT job_id, name AS job_name, unnest(steps, recursive := true) FROM agent_job)
WHERE {_target_database_filter("database_name")}"""

RUNNING_COUNTS = """
SELECT job_id, name AS job_name,
    coalesce(len([r FOR r IN runs IF r.start_execution_date IS NOT NULL AND r.stop_execution_date IS NULL]), 0)
        AS running,
    running > 0 AS is_running
FROM agent_job"""

FINISHED_RUNS = """(
    SELECT DISTINCT job_id, name, originating_server_id, r.start_execution_date AS began,
        r.stop_execution_date AS ended
    FROM (SELECT *, unnest(runs) AS r FROM agent_job) WHERE ended > began
)"""

BUSINESS_HOUR_LOAD = f"""
WITH run_days AS (
    SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight FROM {FINISHED_RUNS}
),
measured AS (
    SELECT job_id, name, began, ended,
        sum(if(isodow(midnight) < 6, greatest(0, epoch(
            least(ended, midnight + INTERVAL 17 HOURS) - greatest(began, midnight + INTERVAL 7 HOURS))), 0)) AS inside
    FROM run_days GROUP BY ALL
)
SELECT job_id, name AS job_name, count(*) AS runs, sum(epoch(ended - began)) AS run_seconds,
    sum(inside) AS business_seconds,
    count(*) FILTER (inside > 0 AND (isodow(began) > 5 OR hour(began) < 7 OR hour(began) >= 17)) AS spilled_runs
FROM measured GROUP BY ALL"""

OVERLAPPING_JOBS = f"""
SELECT a.job_id AS job_a, b.job_id AS job_b, a.originating_server_id, count(*) AS overlap_count,
    sum(epoch(least(a.ended, b.ended) - greatest(a.began, b.began))) AS overlap_seconds
FROM {FINISHED_RUNS} a JOIN {FINISHED_RUNS} b
    ON a.originating_server_id = b.originating_server_id AND a.job_id < b.job_id
    AND a.began < b.ended AND b.began < a.ended
GROUP BY ALL"""

PLANNED_STARTS = f"""
WITH live AS (
    SELECT job_id, originating_server_id, s, epoch(({_time("s.active_start_time")})::TIME)::BIGINT AS first_second,
        MAP {{2: 1, 4: 60, 8: 3600}}[s.freq_subday_type] * s.freq_subday_interval::BIGINT AS gap,
        unnest(generate_series(TIMESTAMP '2025-11-01', TIMESTAMP '2025-11-30', INTERVAL 1 DAY)) AS midnight
    FROM (SELECT *, unnest(schedules) AS s FROM agent_job WHERE enabled = 1)
    WHERE s.enabled = 1 AND s.freq_interval >= 1
),
firings AS (
    SELECT *, unnest(range(first_second, 86400, if(gap > 0, gap, 86400))) AS second_of_day
    FROM live
    WHERE CASE s.freq_type WHEN 4 THEN (day(midnight) - 1) % s.freq_interval = 0
        WHEN 8 THEN (s.freq_interval >> dayofweek(midnight)) & 1 = 1 WHEN 16 THEN day(midnight) = s.freq_interval END
)
SELECT originating_server_id, midnight + to_hours(second_of_day // 3600) AS hour_start, count(*) AS starts,
    count(DISTINCT job_id) AS jobs
FROM firings GROUP BY ALL"""
