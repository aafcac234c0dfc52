"""DuckDB reference SQL for the upload queries with their default settings, excluding generated ids.

These queries share no code with the Spark implementation, and the tests compare the results of the two.
"""

_CONTENT_WITHOUT_BOM = "if(starts_with(content, chr(65279)), content[2:], content)"


def _split_lines_sql(layout: str) -> str:
    return rf"""(
    SELECT file_path, has_header, uploaded_at, coalesce(nullif(field_delimiter, ''), ',') AS separator,
        unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array({_CONTENT_WITHOUT_BOM}, '\r\n|\n|\r') AS pieces FROM upload_file WHERE layout = '{layout}')
)"""


_DATA_LINE_FILTER = "line <> '' AND NOT (has_header AND line_no = 1)"

REQUESTED_NUMBERS = f"SELECT DISTINCT trim(line, ' ') AS number FROM {_split_lines_sql('claim_list')} WHERE number <> ''"

LIST_MENTIONS = f"""
SELECT file_path, uploaded_at, trim(line, ' ') AS value
FROM {_split_lines_sql("claim_list")}
WHERE value <> ''
QUALIFY NOT has_header OR value <> first_value(value) OVER (PARTITION BY file_path ORDER BY line_no)"""

LIST_VALUES = f"SELECT file_path, value FROM ({LIST_MENTIONS})"

RAW_LINES = rf"""
WITH files AS (
    SELECT file_path, has_header,
        CASE WHEN contains(content, e'\r\n') THEN 'CRLF' WHEN contains(content, e'\n') THEN 'LF' ELSE 'CR' END
            AS terminator,
        string_split({_CONTENT_WITHOUT_BOM}, replace(replace(terminator, 'CR', e'\r'), 'LF', e'\n')) AS pieces
    FROM upload_file
)
SELECT file_path, line_no, terminator, trim(piece, ' ') AS value
FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no FROM files)
WHERE value <> '' AND NOT (has_header AND line_no = 1)"""

LINE_ENDING_PROFILE = r"""
SELECT file_path, length(content) AS file_length, len(regexp_extract_all(content, '\r\n')) AS crlf_count,
    len(regexp_extract_all(content, '\n')) AS lf_count, len(regexp_extract_all(content, '\r')) AS cr_count,
    left(content, 500) AS first_500
FROM upload_file"""

_CONTACT_LINES = f"""(
    SELECT file_path, regexp_full_match(line, pattern) AND list_max([length(v) FOR v IN texts]) <= 255 AS good, texts
    FROM (
        SELECT file_path, line,
            replace('F[D]F[D]F[D]F', 'F', '("(?:[^"]|"")*"|[^"D][^D]*|)').replace('D', separator) AS pattern,
            [regexp_extract(line, '^' || pattern || '$', 1), regexp_extract(line, '^' || pattern || '$', 2),
                regexp_extract(line, '^' || pattern || '$', 3), regexp_extract(line, '^' || pattern || '$', 4)]
                AS fields,
            [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS texts
        FROM {_split_lines_sql("contact")} WHERE {_DATA_LINE_FILTER})
)"""

CONTACTS_WITHOUT_IDS = f"""
SELECT file_path, nullif(texts[1], '') AS name, nullif(texts[2], '') AS email, nullif(texts[3], '') AS phone,
    nullif(texts[4], '') AS address, TIMESTAMP '2025-10-31 18:00:00' AS import_date, 'svc' AS created_by
FROM {_CONTACT_LINES} WHERE good"""

CONTACT_FILE_OUTCOMES = f"""
SELECT file_path, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
    if(bad_lines <= 10, 'loaded', 'failed') AS status, if(bad_lines <= 10, good_lines, 0) AS loaded_rows
FROM upload_file LEFT JOIN {_CONTACT_LINES} USING (file_path)
WHERE layout = 'contact'
GROUP BY file_path"""

_AMOUNT_LINES = f"""
amount_lines AS (
    SELECT file_path, line_no, string_split(line, separator) AS f FROM {_split_lines_sql("amount")} WHERE {_DATA_LINE_FILTER}
)"""

_MONEY_PATTERN = r"(-?[0-9]{1,15}(\.[0-9]{1,4})?)?"

AMOUNT_VIOLATIONS = f"""
WITH {_AMOUNT_LINES},
rules(place, rule, pattern) AS (
    VALUES (1, 'claim_procedure_id', '[0-9]{{1,18}}'), (2, 'contract_amount', '{_MONEY_PATTERN}'),
        (3, 'copay_amount', '{_MONEY_PATTERN}'), (4, 'deductible_amount', '{_MONEY_PATTERN}'), (5, 'net_payment', '{_MONEY_PATTERN}'),
        (6, 'is_capitated', '[01]?'), (7, 'active', '[01]'), (8, 'created_user_name', '(?s).{{1,128}}')
),
fields AS (
    SELECT file_path, line_no, unnest(f) AS value, generate_subscripts(f, 1) AS place
    FROM amount_lines WHERE len(f) = 8
)
SELECT file_path, line_no, 'field_count' AS rule, NULL::VARCHAR AS value FROM amount_lines WHERE len(f) <> 8
UNION ALL
SELECT file_path, line_no, rule, value FROM fields JOIN rules USING (place) WHERE NOT regexp_full_match(value, pattern)
UNION ALL
SELECT file_path, line_no, 'foreign_key', value FROM fields
WHERE place = 1 AND regexp_full_match(value, '[0-9]{{1,18}}')
    AND try_cast(value AS BIGINT) NOT IN (SELECT claim_procedure_id FROM claim_line)"""

POSTINGS_WITHOUT_IDS = f"""
WITH {_AMOUNT_LINES}
SELECT try_cast(f[1] AS BIGINT) AS claim_procedure_id, 1 AS plan_iteration_index,
    try_cast(f[2] AS DECIMAL(19, 4)) AS contract_amount, try_cast(f[3] AS DECIMAL(19, 4)) AS copay_amount,
    try_cast(f[4] AS DECIMAL(19, 4)) AS deductible_amount, try_cast(f[5] AS DECIMAL(19, 4)) AS net_payment,
    nullif(f[6], '') = '1' AS is_capitated, f[7] = '1' AS active, f[8] AS created_user_name,
    TIMESTAMP '2025-10-31 18:00:00' AS created_date, 'svc' AS modified_user_name, created_date AS modified_date
FROM amount_lines ANTI JOIN ({AMOUNT_VIOLATIONS}) USING (file_path, line_no)"""
