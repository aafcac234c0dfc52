"""DuckDB reference queries for the turnaround reports with their default settings.

They share no code with the Spark plans, and the tests compare the two.
"""

CLAIMS_WITH_LATENESS = """(
    SELECT *, len([
        d FOR d IN generate_series(
            received_date + 1, coalesce(adjudicated_date::DATE, DATE '2025-10-31'), INTERVAL 1 DAY)
        IF isodow(d) < 6]) > 10 AS is_late
    FROM claim WHERE received_date IS NOT NULL
)"""

WEEKLY_SERVICE_LEVEL = f"""
SELECT date_trunc('week', received_date)::DATE AS week_start, repriced_network,
    count(adjudicated_date) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
    count(*) - on_time - late AS undecided, on_time / nullif(on_time + late, 0) AS on_time_share,
    on_time_share >= 0.9 AS target_met
FROM {CLAIMS_WITH_LATENESS}
WHERE (adjudicated_date::DATE < received_date) IS NOT TRUE
GROUP BY 1, 2"""

DAILY_INVENTORY = """
WITH stays AS (
    SELECT received_date AS came, if(adjudicated_date::DATE < came, came, adjudicated_date::DATE) AS went
    FROM claim WHERE received_date IS NOT NULL
)
SELECT calendar_day, count(*) FILTER (came = calendar_day) AS received,
    count(*) FILTER (went = calendar_day) AS adjudicated,
    count(*) FILTER (went IS NULL OR went > calendar_day) AS waiting
FROM (SELECT unnest(generate_series(min(came), max(came), INTERVAL 1 DAY))::DATE AS calendar_day FROM stays)
JOIN stays ON came <= calendar_day
GROUP BY ALL"""
