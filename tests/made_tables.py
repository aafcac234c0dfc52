"""Generate skewed and edge-case tables that stress the queries more than the samples do. All data is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.sources.schemas import SCHEMAS
from tests.support import add_parquet_file, arrow_schema

# Non-nullable columns per table, in addition to the first column.
REQUIRED_COLUMNS = {
    "result_amount": "claim_procedure_id plan_iteration_index active created_user_name created_date "
    "modified_user_name modified_date",
    "command_event": "action ts delta",
    "agent_job": "name enabled date_created date_modified originating_server_id",
    "upload_file": "layout has_header uploaded_at content",
}
TABLES_ALLOWING_DUPLICATES = (
    "claim_result_code",
    "result_override",
    "mismatch_worklist",
    "command_event",
)
SKEWED_COLUMNS = {
    "claim": ["claim_ud"],
    "claim_line": ["claim_id"],
    "result_key": ["claim_procedure_id"],
    "result_override": ["result_key_id"],
    "result_amount": ["claim_procedure_id"],
    "mismatch_worklist": ["claim_id"],
    "batch_worklist": ["batch_id", "new_claim_id"],
    "command_event": ["server_id", "body"],
    "agent_job": ["name"],
    "claim_payee": ["provider_id"],
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "É",
    'q"\\',
    "x\r\ny",
    "N/A",
    "claims",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "0.0049",
    "-0.005",
    "0.005",
    "999.995",
    "-1234.565",
    "999999999999999.9999",
]
EDGE_CASE_TIMESTAMPS = [
    boundary + timedelta(hours=hours, microseconds=micros)
    for boundary in (
        datetime(2025, 9, 15),
        datetime(2025, 10, 24),
        datetime(2025, 10, 30, 18),
        datetime(2025, 10, 31),
    )
    for hours in (0, 1, 2, 7, 17)
    for micros in (-1, 0, 60_000_000)
]
FILE_CONTENT_FRAGMENTS = [
    "\n",
    "\r",
    "\r\n",
    "\n",
    "a",
    " ",
    "\t",
    ",",
    "|",
    '"',
    '""',
    "\N{BYTE ORDER MARK}",
    "\N{NEXT LINE}",
]
FILE_CONTENT_FRAGMENTS += [
    "\na,,\N{GRINNING FACE},",
    '\n"a|b"|""||',
    "\n7,1.5,,-0,2,,1,u",
    "\n007|||||0|0|",
]
FILE_CONTENT_FRAGMENTS += ["\N{GRINNING FACE}" * 127]
VALUES_BY_COLUMN = {
    "repriced_network": ["", "a", "A", "a ", "É", "é"],
    "claim_ud": ["a", "aa", '"', "\t", "A", ""],
    "provider_network_id": range(7, 17),
    "adjudication_status_id": [1, 1, 1, 2, 4, 15],
    "result_code_id": [*range(100, 109), 4520, 1470, 1838, 1634],
    "batch_id": [None, None, 0, 1, 2],
    "server_id": [1, 2, 3],
    "originating_server_id": [1, 2],
    "command_id": range(400),
    "delta": [1, 1, 1, -1, -1, -1, 0],
    "action": ["negate", *["clear", "adjudicate"] * 3, "adjudicate_all", "other"],
    "body": [
        f"<InternalId>{claim}</InternalId><Username>{user}</Username>"
        for claim in [*range(8), "", "x", "007", "1" * 19]
        for user in ("", "a", "A", "a&amp;b", "a&b", "<\n")
    ],
    "layout": ["claim_list", "contact", "amount", "other"],
    "field_delimiter": ["", ",", "|"],
    "enabled": [0, 1, 1, 1, 2],
    **dict.fromkeys(
        ["last_run_date", "next_run_date"], [0, 20240229, 20230229, 1010101, -1]
    ),
    **dict.fromkeys(
        ["last_run_time", "next_run_time", "active_start_time"],
        [0, 500, 235900, 235959, 240000, 61],
    ),
    "freq_subday_interval": [-1, 0, 7, 3600],
}


def write_perturbed_tables(source_dir: str, output_dir: Path) -> str:
    """Copy each table into two shuffled files, adding nulls, duplicates and hot keys covering a third of the rows."""
    rng = random.Random(7)
    for table in SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        hot_keys = {column: rows[0][column] for column in SKEWED_COLUMNS.get(table, [])}
        _write_split_table(
            output_dir,
            table,
            [row | hot_keys if rng.random() < 1 / 3 else row for row in rows],
            rng,
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 11) -> str:
    """Write tables sampled from a few edge-case values so that ties, key collisions and boundary cases are common."""
    rng = random.Random(seed)
    row_counts = {
        "provider_network": 9,
        "command_event": 900,
        "result_key": 250,
        "result_amount": 300,
    }
    for table in SCHEMAS:
        schema = arrow_schema(table)
        rows = [
            {field.name: _sample_field_value(field, rng) for field in schema}
            for _ in range(row_counts.get(table, 120))
        ]
        if table not in TABLES_ALLOWING_DUPLICATES:
            for key, row in enumerate(
                rows, start=7 if table == "provider_network" else -2
            ):
                row[schema[0].name] = (
                    f"{rng.choice(EDGE_CASE_STRINGS)}{key}"
                    if pa.types.is_string(schema[0].type)
                    else key
                )
        _write_split_table(output_dir, table, rows, rng)
    return str(output_dir)


def _sample_field_value(field: pa.Field, rng: random.Random):
    if field.name == "content":
        return "".join(rng.choices(FILE_CONTENT_FRAGMENTS, k=rng.randrange(40)))
    if pa.types.is_list(field.type):
        return [
            {
                subfield.name: _sample_field_value(subfield, rng)
                for subfield in field.type.value_type
            }
            for _ in range(rng.randrange(4))
        ]
    values_by_type = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.binary(): [b"", b"\x00\xff"],
        pa.bool_(): [True, False],
        pa.int32(): [0, 1, 2, 4, 8, 16, 32],
        pa.int64(): [*range(8), *range(-2, 125)],
        pa.decimal128(19, 4): [Decimal(amount) for amount in EDGE_CASE_AMOUNTS],
        pa.timestamp("us"): EDGE_CASE_TIMESTAMPS,
        pa.date32(): [timestamp.date() for timestamp in EDGE_CASE_TIMESTAMPS],
    }
    return rng.choice(VALUES_BY_COLUMN.get(field.name, values_by_type[field.type]))


def _write_split_table(
    output_dir: Path, table: str, rows: list[dict], rng: random.Random
) -> None:
    if table == "command_event":
        rows = list({(row["command_id"], row["delta"]): row for row in rows}.values())
    nullable_columns = [
        column
        for column in list(rows[0])[1:]
        if column not in REQUIRED_COLUMNS.get(table, "").split()
    ]
    for row in rows[1:]:
        row.update(
            {column: _inject_nulls(row[column], rng) for column in nullable_columns}
        )
    if table in TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    for file_rows in (rows[::2], rows[1::2]):
        add_parquet_file(output_dir, table, file_rows)


def _inject_nulls(value, rng: random.Random):
    if rng.random() < 0.04:
        return None
    if isinstance(value, list):
        return [_inject_nulls(element, rng) for element in value]
    if isinstance(value, dict):
        return {name: _inject_nulls(field, rng) for name, field in value.items()}
    return value
