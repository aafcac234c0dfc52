"""DuckDB reference queries for the data quality checks with their default settings.

These are implemented independently of the Spark plans, and the tests compare the results.
"""


def _key_violations_sql(table: str, key_expr: str) -> str:
    return f"""
SELECT '{table}' AS table_name, if(key_value IS NULL, 'null', 'duplicate') AS problem, key_value, count(*) AS row_count
FROM (SELECT ({key_expr})::VARCHAR AS key_value FROM {table})
GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""


KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _key_violations_sql("claim", "claim_ud"),
        _key_violations_sql("claim_line", "claim_id || '|' || claim_line_sequence"),
        _key_violations_sql("result_key", "claim_procedure_id"),
        _key_violations_sql("result_override", "result_key_id"),
        _key_violations_sql("result_amount", "adjudication_result_amount_id"),
    ]
)


def _orphans_sql(table: str, column: str, parent_table: str) -> str:
    return f"""
SELECT '{table}.{column}' AS child_column, {column} AS missing_id, count(*) AS row_count
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent_table}) GROUP BY {column}"""


ORPHANS = " UNION ALL ".join(
    [
        _orphans_sql("claim_line", "claim_id", "claim"),
        _orphans_sql("claim_result_code", "claim_id", "claim"),
        _orphans_sql("mismatch_worklist", "claim_id", "claim"),
        _orphans_sql("batch_worklist", "claim_id", "claim"),
        _orphans_sql("batch_worklist", "new_claim_id", "claim"),
        _orphans_sql("result_key", "claim_procedure_id", "claim_line"),
        _orphans_sql("result_amount", "claim_procedure_id", "claim_line"),
        _orphans_sql("result_override", "result_key_id", "result_key"),
        _orphans_sql("result_key", "provider_network_id", "provider_network"),
        _orphans_sql("result_override", "provider_network_id", "provider_network"),
    ]
)

NULL_COUNTS = """
SELECT column_name, (cid + 1)::INT AS ordinal, total_rows - filled AS null_rows, total_rows
FROM (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM result_amount)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
JOIN pragma_table_info('result_amount') ON name = column_name"""

LOAD_PREVIEW = "SELECT *, count(*) OVER () AS total_rows FROM result_amount ORDER BY 1 DESC LIMIT 10"
