"""Shared test helpers for locating sample data, comparing results with DuckDB and building small tables."""

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.schemas import SCHEMAS

# Force small tables through the large-table code paths: shuffle joins and skew handling.
NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Disable AQE partition coalescing so small shuffles use as many tasks as large ones.
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))

    double_indices = [
        index for index, dtype in enumerate(expected_types) if dtype == "double"
    ]

    def get_row_key(row: tuple) -> tuple:
        return tuple(
            value for index, value in enumerate(row) if index not in double_indices
        )

    actual_rows = [tuple(row) for row in df.collect()]
    expected_rows = expected.fetchall()
    actual_counts = Counter(map(get_row_key, actual_rows))
    expected_counts = Counter(map(get_row_key, expected_rows))
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}; {len(missing)} missing: {missing[:3]}"
    expected_by_key = {get_row_key(row): row for row in expected_rows}
    for row in actual_rows:
        for index in double_indices:
            actual_value = row[index]
            expected_value = expected_by_key[get_row_key(row)][index]
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-9
            ), row


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls last, selecting only `columns` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def create_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is DDL or a table name; missing dict keys become null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def add_parquet_file(
    data_dir: Path, table: str, rows: list | pa.Table, schema: str | None = None
) -> None:
    """Append one Parquet file to a table in `data_dir`."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _to_arrow_table(schema or table, rows)
    )
    file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every table in `SCHEMAS` to `data_dir`. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        add_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def list_part_files(output_dir: str) -> list[Path]:
    """Recursively list the part files in a Spark output directory, sorted by path."""
    return sorted(Path(output_dir.removeprefix("file:")).rglob("part-*"))


def read_part_files(output_dir: str) -> bytes:
    """Return the concatenated contents of the files from `list_part_files`."""
    return b"".join(file.read_bytes() for file in list_part_files(output_dir))


def parse_command_body(body: str) -> tuple[str | None, int | None, str | None]:
    """Parse a command body's root tag, ID and user with ElementTree. All three are None for malformed XML."""
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return None, None, None
    internal_id, user = (
        root.findtext(f"{{*}}{name}", "").strip() for name in ("InternalId", "Username")
    )
    is_valid_id = (
        internal_id.isascii() and internal_id.isdigit() and len(internal_id) <= 18
    )
    return (
        root.tag.rpartition("}")[2],
        int(internal_id) if is_valid_id else None,
        user or None,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def arrow_schema(schema: str) -> pa.Schema:
    """Return the Arrow schema for a DDL string or a table name in `SCHEMAS`."""
    return to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    fields = arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)
