"""DuckDB reference SQL for the reconciliation queries with their default settings.

These statements share no code with the Spark implementation, and the tests compare the results of the two.
"""

_RUN_TIME = "TIMESTAMP '2025-10-31 18:00:00'"
_LAST_WEEK_FILTER = "c.modified_date >= TIMESTAMP '2025-10-24'"
_LAST_DAY_FILTER = "c.modified_date >= TIMESTAMP '2025-10-30 18:00:00'"

_LABEL_MAPPINGS_CTE = """
entries AS (
    SELECT e.repriced_network AS label, provider_network_id AS network, e.provider_network_nm AS expected, own_name
    FROM (SELECT provider_network_id, provider_network_nm AS own_name, unnest(network_map) AS e FROM provider_network)
)"""


def _network_level_sql(network_column: str, default: str) -> str:
    return f"CASE WHEN {network_column} IN (9, 10, 12) THEN 2 WHEN {network_column} IN (8, 11) THEN 1 ELSE {default} END"


def _scope_ctes(claim_filter: str) -> str:
    """Build the `entries`, `lines` and `keys` CTEs.

    `lines` holds the non-negated lines of open claims, left-joined to result keys. `keys` keeps the matched rows.
    """
    return f"""{_LABEL_MAPPINGS_CTE},
lines AS (
    SELECT c.claim_id, c.claim_ud, c.repriced_network, c.modified_user_name, l.claim_procedure_id,
        l.claim_line_sequence, k.result_key_id, n.provider_network_nm AS base,
        c.claim_id IN (SELECT claim_id FROM claim_result_code WHERE result_code_id IN (1470, 1838, 1634)) AS barred,
        c.claim_id IN (SELECT claim_id FROM claim_result_code WHERE result_code_id NOT IN (1470, 1838, 1634)) AS coded
    FROM claim c
    JOIN claim_line l ON l.claim_id = c.claim_id AND NOT l.is_negated
    LEFT JOIN result_key k ON k.claim_procedure_id = l.claim_procedure_id
    LEFT JOIN provider_network n ON n.provider_network_id = k.provider_network_id
    WHERE {claim_filter} AND c.adjudication_status_id NOT IN (4, 15)
),
keys AS (FROM lines WHERE result_key_id IS NOT NULL)"""


def _assignments_sql(overrides: str = "result_override") -> str:
    return f"""(
    SELECT k.*, o.result_key_id IS NOT NULL AS overridden, o.provider_network_id AS override_id,
        n.provider_network_id IS NOT NULL AS known, n.provider_network_nm AS override_name,
        coalesce(override_name, base) AS effective, e.network, e.expected,
        e.network IS NOT NULL AND coalesce(effective, '') <> coalesce(e.expected, '') AS wrong
    FROM lines k
    LEFT JOIN {overrides} o ON o.result_key_id = k.result_key_id
    LEFT JOIN provider_network n ON n.provider_network_id = o.provider_network_id
    LEFT JOIN entries e ON e.label = k.repriced_network
)"""


def _line_findings_sql(overrides: str = "result_override") -> str:
    return f"""
SELECT result_key_id, claim_id, claim_ud, repriced_network, claim_line_sequence, base AS base_network,
    override_name AS override_network, expected AS expected_network
FROM {_assignments_sql(overrides)}
WHERE wrong AND effective IS NOT NULL AND NOT barred
QUALIFY row_number() OVER (PARTITION BY result_key_id ORDER BY network, expected, override_name) = 1"""


_CLAIM_FINDINGS = f"""
SELECT claim_id, claim_ud, repriced_network, modified_user_name, base AS base_network,
    override_name AS override_network, expected AS expected_network
FROM {_assignments_sql()}
WHERE coded AND (override_id IS NULL OR override_id <> network)
    AND (coalesce(base, '') <> coalesce(expected, '') OR override_name <> coalesce(expected, ''))
QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY claim_procedure_id, result_key_id, network, expected, override_name) = 1"""


def _repaired_overrides_sql(
    use_line_rules: bool, overrides: str = "result_override"
) -> str:
    """Build a subquery for the override table after one repair run, with `inserted` and `updated` flags."""
    return f"""(
    WITH grown AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM (
            SELECT *, false AS inserted FROM {overrides}
            UNION ALL
            SELECT {"DISTINCT" if use_line_rules else ""} result_key_id, network, {_network_level_sql("network", "NULL")}, 3, 3,
                'svc', 'svc', {_RUN_TIME}, true, true
            FROM {_assignments_sql(overrides)}
            WHERE result_key_id IS NOT NULL AND NOT overridden AND wrong {"AND NOT barred" if use_line_rules else ""})
    ),
    fixes AS (
        SELECT row_no, min(e.network) AS fixed
        FROM grown o
        JOIN keys k ON k.result_key_id = o.result_key_id
        JOIN entries e ON e.label = k.repriced_network
        LEFT JOIN provider_network n ON n.provider_network_id = o.provider_network_id
        WHERE coalesce(n.provider_network_nm, base, '') <> coalesce(expected, '')
            {"AND coded AND n.provider_network_id IS NOT NULL" if use_line_rules else ""}
        GROUP BY row_no
    )
    SELECT result_key_id, coalesce(fixed, provider_network_id) AS provider_network_id,
        {_network_level_sql("fixed", "network_level_id")} AS network_level_id,
        if(fixed IS NULL, network_reason_id, 3) AS network_reason_id,
        if(fixed IS NULL, level_reason_id, 3) AS level_reason_id,
        created_user_name, modified_user_name, modified_date, active, inserted, fixed IS NOT NULL AS updated
    FROM grown LEFT JOIN fixes USING (row_no)
)"""


LINE_MISMATCHES = f"WITH {_scope_ctes(_LAST_WEEK_FILTER)} {_line_findings_sql()}"
LINE_MISMATCHES_OF_ANY_AGE = f"WITH {_scope_ctes('true')} {_line_findings_sql()}"
CLAIM_MISMATCHES = f"WITH {_scope_ctes(_LAST_DAY_FILTER)} {_CLAIM_FINDINGS}"

_SELECT_WITHOUT_FLAGS = "SELECT * EXCLUDE (inserted, updated) FROM"
OVERRIDES_REPAIRED_BY_LINE = f"WITH {_scope_ctes(_LAST_WEEK_FILTER)} {_SELECT_WITHOUT_FLAGS} {_repaired_overrides_sql(True)}"
OVERRIDES_REPAIRED_BY_CLAIM = f"WITH {_scope_ctes(_LAST_DAY_FILTER)} {_SELECT_WITHOUT_FLAGS} {_repaired_overrides_sql(False)}"
OVERRIDES_OF_ANY_AGE_REPAIRED_BY_CLAIM = f"WITH {_scope_ctes('true')} {_SELECT_WITHOUT_FLAGS} {_repaired_overrides_sql(False)}"
LINE_MISMATCHES_AFTER_REPAIR = f"WITH {_scope_ctes(_LAST_WEEK_FILTER)} {_line_findings_sql(_repaired_overrides_sql(True))}"

_PENDING_ADJUDICATION_FILTER = "c.claim_id IN (SELECT new_claim_id FROM batch_worklist WHERE batch_id IS NOT NULL AND to_adjudicate)"
OVERRIDES_REFRESHED_FOR_BATCHES = f"WITH {_scope_ctes(_PENDING_ADJUDICATION_FILTER)} {_SELECT_WITHOUT_FLAGS} {_repaired_overrides_sql(False)}"

NEW_WORKLIST_ROWS = f"""
SELECT claim_id, claim_ud, repriced_network, base_network, override_network, expected_network, true AS to_process,
    'svc' AS created_user_name, {_RUN_TIME} AS created_date, {_RUN_TIME} AS modified_date,
    'svc' AS modified_user_name
FROM ({LINE_MISMATCHES})"""

REPORT_AFTER_DAILY_JOB = f"""
SELECT * REPLACE (if(to_process, false, to_process) AS to_process)
FROM (FROM mismatch_worklist UNION ALL {NEW_WORKLIST_ROWS})
WHERE created_date >= TIMESTAMP '2025-10-31'"""

TODAYS_MISMATCHES = (
    "FROM mismatch_worklist WHERE created_date >= TIMESTAMP '2025-10-31'"
)
TODAYS_SUMMARY = (
    f"SELECT {_RUN_TIME} AS run_time, count(*) AS records {TODAYS_MISMATCHES}"
)

NETWORK_ASSIGNMENTS = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)}
SELECT claim_procedure_id, result_key_id, claim_id, claim_ud, repriced_network, claim_line_sequence,
    base AS base_network, override_name AS override_network, expected AS expected_network, wrong AS is_mispriced
FROM {_assignments_sql("(SELECT DISTINCT result_key_id, provider_network_id FROM result_override)")}"""

INSERTED_OVERRIDES = f"{OVERRIDES_REPAIRED_BY_LINE} WHERE inserted"

OVERRIDE_CORRECTIONS = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)}
SELECT result_key_id, override_id AS provider_network_id, min(network) AS new_network_id,
    (SELECT count(*) FROM result_override o
        WHERE o.result_key_id = c.result_key_id AND o.provider_network_id = c.override_id) AS override_rows
FROM {_assignments_sql()} c
WHERE wrong AND known AND coded
GROUP BY result_key_id, override_id"""


def _run_counts_sql(run_no: int) -> str:
    previous_overrides = "result_override" if run_no == 1 else f"after_{run_no - 1}"
    return f"""
SELECT {run_no} AS run_no, (SELECT count(*) FROM ({_line_findings_sql(previous_overrides)})) AS tracked,
    count(*) FILTER (inserted) AS inserted, count(*) FILTER (updated) AS updated, count(*) AS override_rows
FROM run_{run_no}"""


REPEATED_RUN_COUNTS = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)},
run_1 AS MATERIALIZED {_repaired_overrides_sql(True)}, after_1 AS ({_SELECT_WITHOUT_FLAGS} run_1),
run_2 AS MATERIALIZED {_repaired_overrides_sql(True, "after_1")}, after_2 AS ({_SELECT_WITHOUT_FLAGS} run_2),
run_3 AS MATERIALIZED {_repaired_overrides_sql(True, "after_2")}
{" UNION ALL ".join(_run_counts_sql(run_no) for run_no in (1, 2, 3))}"""

AFFECTED_ROWS = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)}, run_1 AS {_repaired_overrides_sql(True)}
SELECT tracked, inserted, updated FROM ({_run_counts_sql(1)})"""

LATEST_OVERRIDES = """
SELECT *, count(*) OVER (PARTITION BY result_key_id) - 1 AS dropped_rows
FROM result_override
QUALIFY row_number() OVER (
    PARTITION BY result_key_id
    ORDER BY modified_date DESC NULLS LAST, provider_network_id, network_level_id, network_reason_id,
        level_reason_id, created_user_name, modified_user_name, active) = 1"""

EXACT_AND_LOOSE_MISMATCHES = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)},
effective_names AS (
    SELECT DISTINCT result_key_id, claim_id, repriced_network, effective FROM {_assignments_sql()}
    WHERE NOT barred AND effective IS NOT NULL
)
SELECT result_key_id, claim_id,
    bool_or(EXISTS (
        FROM entries WHERE label = repriced_network AND effective <> coalesce(expected, ''))) AS exact_mismatch,
    bool_or(EXISTS (
        FROM entries
        WHERE rtrim(lower(label), ' ') = rtrim(lower(repriced_network), ' ')
            AND rtrim(lower(effective), ' ') <> rtrim(lower(coalesce(expected, '')), ' '))) AS loose_mismatch
FROM effective_names
GROUP BY result_key_id, claim_id
HAVING exact_mismatch OR loose_mismatch"""

DAILY_MISMATCH_RATES = f"""
WITH {_LABEL_MAPPINGS_CTE},
judged AS (
    SELECT c.repriced_network, c.received_date, k.result_key_id,
        bool_or(coalesce(n.provider_network_nm, '') <> coalesce(e.expected, '')) AS wrong
    FROM claim c
    JOIN entries e ON e.label = c.repriced_network
    JOIN claim_line l ON l.claim_id = c.claim_id AND NOT l.is_negated
    JOIN result_key k ON k.claim_procedure_id = l.claim_procedure_id
    LEFT JOIN provider_network n ON n.provider_network_id = k.provider_network_id
    WHERE c.received_date IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT repriced_network, received_date, count(*) AS result_keys, count(*) FILTER (wrong) AS wrong_keys
    FROM judged GROUP BY ALL
)
SELECT *, wrong_keys / result_keys AS wrong_rate, sum(wrong_keys) OVER w / sum(result_keys) OVER w AS wrong_rate_7d
FROM daily
WINDOW w AS (PARTITION BY repriced_network ORDER BY received_date RANGE INTERVAL 6 DAYS PRECEDING)"""

PAYMENT_EXPOSURE = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)},
mispriced AS (
    FROM {_assignments_sql()} WHERE wrong AND effective IS NOT NULL AND NOT barred
    QUALIFY row_number() OVER (
        PARTITION BY claim_procedure_id ORDER BY result_key_id, network, expected, effective) = 1
)
SELECT expected AS expected_network, effective AS effective_network,
    count(DISTINCT m.claim_procedure_id) AS lines, count(DISTINCT claim_id) AS claims,
    coalesce(sum(contract_amount), 0) AS contract_amount, coalesce(sum(net_payment), 0) AS net_payment
FROM mispriced m LEFT JOIN result_amount a ON a.claim_procedure_id = m.claim_procedure_id AND a.active
GROUP BY ALL"""

FINDINGS_BY_RULE_SET = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)},
by_claim AS ({_CLAIM_FINDINGS}),
by_line AS (SELECT claim_id, count(*) AS findings FROM ({_line_findings_sql()}) GROUP BY ALL)
SELECT c.claim_id, c.repriced_network,
    CASE WHEN a.claim_id IS NULL THEN 'line_rules' WHEN b.claim_id IS NULL THEN 'claim_rules' ELSE 'both' END
        AS found_by,
    coalesce(findings, 0) AS line_findings
FROM claim c LEFT JOIN by_claim a ON a.claim_id = c.claim_id LEFT JOIN by_line b ON b.claim_id = c.claim_id
WHERE a.claim_id IS NOT NULL OR b.claim_id IS NOT NULL"""

TRACKING_AND_REPAIR_GAPS = f"""
WITH {_scope_ctes(_LAST_WEEK_FILTER)}
SELECT result_key_id, claim_id,
    result_key_id IN (SELECT result_key_id FROM ({_line_findings_sql()})) AS tracked,
    result_key_id IN (SELECT result_key_id FROM {_repaired_overrides_sql(True)} WHERE inserted OR updated) AS repaired
FROM keys
GROUP BY ALL
HAVING tracked <> repaired"""

EXCLUSION_FUNNEL = f"""
WITH {_LABEL_MAPPINGS_CTE}
SELECT
    CASE
        WHEN c.claim_id IS NULL THEN 'no_claim'
        WHEN ({_LAST_WEEK_FILTER}) IS NOT TRUE THEN 'not_recent'
        WHEN coalesce(c.adjudication_status_id, 4) IN (4, 15) THEN 'status'
        WHEN l.is_negated IS NOT FALSE THEN 'negated'
        WHEN c.claim_id IN (SELECT claim_id FROM claim_result_code WHERE result_code_id IN (1470, 1838, 1634))
            THEN 'excluded_code'
        WHEN NOT EXISTS (FROM entries WHERE label = c.repriced_network) THEN 'unmapped'
        WHEN NOT EXISTS (FROM result_key k WHERE k.claim_procedure_id = l.claim_procedure_id) THEN 'no_result'
        ELSE 'checked'
    END AS reason,
    count(*) AS lines, count(DISTINCT l.claim_id) AS claims
FROM claim_line l LEFT JOIN claim c ON c.claim_id = l.claim_id
GROUP BY 1"""

LABEL_FINDINGS = f"""
WITH {_LABEL_MAPPINGS_CTE},
labels AS (SELECT repriced_network AS used FROM claim UNION SELECT label FROM entries),
counted AS (
    SELECT used AS repriced_network,
        (SELECT count(*) FROM claim c WHERE c.repriced_network = used) AS claims,
        (SELECT count(*) FROM entries WHERE label = used) AS entries,
        (SELECT count(DISTINCT network) FROM entries WHERE label = used) AS networks,
        EXISTS (FROM entries WHERE label = used AND coalesce(expected, '') <> coalesce(own_name, '')) AS misnamed
    FROM labels WHERE used IS NOT NULL
)
SELECT * EXCLUDE (misnamed),
    CASE WHEN entries = 0 THEN 'unmapped' WHEN networks > 1 THEN 'ambiguous' WHEN misnamed THEN 'name_differs'
        WHEN entries > 1 THEN 'repeated' WHEN claims = 0 THEN 'unused' ELSE 'ok' END AS finding
FROM counted"""

OVERRIDE_FAULTS = f"""
SELECT created_user_name, count(*) AS overrides, count(*) FILTER (n.provider_network_id IS NULL) AS unknown_network,
    count(*) FILTER (network_level_id IS DISTINCT FROM {_network_level_sql("o.provider_network_id", "network_level_id")})
        AS wrong_level,
    count(*) FILTER (o.provider_network_id = k.provider_network_id) AS same_as_base
FROM result_override o
LEFT JOIN provider_network n ON n.provider_network_id = o.provider_network_id
LEFT JOIN result_key k ON k.result_key_id = o.result_key_id
GROUP BY ALL"""
