"""UTF-8 text file writers. Each writes part files to a new directory and fails if it already exists."""

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.csv_format import LINE_END
from claimloom.plans.shipping import ship_package
from claimloom.plans.sizing import get_shuffle_partitions
from claimloom.sources import task_files

# RFC 4180 quoting. Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Stays well below the 255-byte file name limit.
_MAX_NAME_CHARS = 200


def write_csv(df: DataFrame, path: str) -> None:
    """Write values unmodified as CSV, with a header in every file. Sort order is preserved in file name order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`, including multiline records."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .schema(schema)
        .csv(path)
    )


def write_csv_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write preformatted `csv_line` values with CRLF line endings and a header in every file, without a shuffle.

    Spark's CSV writer is not used because with CRLF it also rewrites the line feeds inside values.
    """
    # The low 33 bits hold the row index within a partition, and each partition becomes one file.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    text = F.concat(F.when(is_first_row, header + LINE_END).otherwise(""), "csv_line")
    lines.select(text.alias("text")).write.option("maxRecordsPerFile", 0).text(
        path, lineSep=LINE_END
    )


def write_documents(
    fragments: DataFrame,
    path: str,
    partition_key: str,
    file_name: Column,
    sort_key: str,
) -> None:
    """Concatenate `text` values in `sort_key` order into one file per `partition_key` and `file_name`.

    Each file goes in the directory given by `encode_partition_path`. Tasks stream and publish their own files, which
    avoids a sequential per-file commit. `path` should belong to a step, which hides the directory until all files
    are written.
    """
    spark = fragments.sparkSession
    output_dir = task_files.create_output_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (value, name), group in groupby(rows, lambda row: row[:2]):
            with task_files.publishing(
                output_dir, f"{encode_partition_path(partition_key, value)}/{name}"
            ) as stream:
                stream.writelines(text for _, _, text in group)
        yield from ()

    ship_package(spark)
    # Cost scales with file count, so set the partition count explicitly to stop AQE from coalescing small partitions.
    repartitioned = fragments.select(
        partition_key, file_name.alias("_name"), sort_key, "text"
    ).repartition(get_shuffle_partitions(spark), partition_key, "_name")
    sorted_fragments = repartitioned.sortWithinPartitions(
        partition_key, "_name", sort_key
    ).select(partition_key, "_name", F.col("text").cast("binary"))
    sorted_fragments.mapInArrow(write_partition, "nothing int").write.format(
        "noop"
    ).mode("append").save()


def encode_partition_path(key: str, value: str) -> str:
    """Return `key=value` with the value percent-encoded, splitting long values into nested directories to avoid truncation."""
    encoded = quote(value, safe="")
    return "/".join(
        f"{key}={encoded[i : i + _MAX_NAME_CHARS]}"
        for i in range(0, len(encoded) or 1, _MAX_NAME_CHARS)
    )
