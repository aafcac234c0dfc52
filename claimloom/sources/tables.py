"""Look up input tables by name."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.sources import folders
from claimloom.sources.schemas import SCHEMAS

# Placeholder path that represents an entire table when it is not backed by files.
NO_FILES_SENTINEL = "no files"
# By default, a file stream skips late files that are more than a week older than the newest file.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Tables(Protocol):
    """A mapping from table name to DataFrame, such as a `TableFolder`, a `Store` or a plain dict."""

    def __getitem__(self, table: str) -> DataFrame: ...

    def __contains__(self, table: str) -> bool: ...


@dataclass(frozen=True)
class TableFolder:
    """A folder that stores each table as `<table>.parquet`, either a single file or a folder of files.

    With `as_stored`, schemas are inferred from the current files instead of using the declared schemas.
    """

    spark: SparkSession
    root: str
    as_stored: bool = False

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table. Using a declared schema avoids a schema inference job."""
        if self.as_stored or table not in SCHEMAS:
            return self.spark.read.parquet(self._path(table))
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def __contains__(self, table: str) -> bool:
        return folders.exists(self.spark, self._path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.options(**ANY_FILE_AGE_OPTIONS).parquet(
            f"{self.root}/{{{table}.parquet}}"
        )

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted input file paths of `df`, or `[NO_FILES_SENTINEL]` if it has none."""
    return sorted(unquote(urlsplit(uri).path) for uri in df.inputFiles()) or [
        NO_FILES_SENTINEL
    ]


def filter_by_files(df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Return the rows read from `files`, a subset of `get_input_files(df)`. Other files are not opened."""
    if set(files) == set(get_input_files(df)):
        return df
    return df.filter(source_file_path().isin(*files))


def source_file_path() -> Column:
    """Return each row's source file path, in the same format as `get_input_files`."""
    return folders.uri_to_path(F.col("_metadata.file_path"))


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins against it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )
