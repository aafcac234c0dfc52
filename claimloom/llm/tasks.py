"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.arrays import byte_lengths, slices
from claimloom.plans.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Process text in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**20


def sanitize_text(column: str) -> Column:
    """Sanitize a text column for operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unpack_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the passthrough `row` struct into columns, adding or overwriting those given in `result_columns`."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def slice_text_batches(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    """Split batches so that each contains either at most `limit` bytes of `text` or a single row."""
    for batch in batches:
        for row_slice in slices(byte_lengths(batch["text"]), limit):
            yield batch[row_slice]


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_records(
    rows: DataFrame, func: Callable[[Batches], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty partition. It must yield one tuple per output row."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        records, buffered_bytes = [], 0
        for record in func(chain([first_batch], batches)) if first_batch else ():
            records.append(record)
            buffered_bytes += sum(map(sys.getsizeof, record))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(records, struct_type))
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(records, struct_type))

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    added_schema: str,
) -> DataFrame:
    """Apply `func` to each group to append the columns in `added_schema`. The caller must limit group sizes."""
    ship_package(rows.sparkSession)
    schema = StructType([*rows.schema, *StructType.fromDDL(added_schema)])
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    # Spark passes timestamps in the session time zone, but requires returned timestamps to be in UTC.
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: func(group).cast(arrow_schema), schema
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF, returning a column of `return_type`."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slices(byte_lengths(texts), SLICE_BYTES)
            ]
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(text)
