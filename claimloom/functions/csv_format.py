"""CSV export format: every field quoted, booleans as 0 or 1, and amounts like -1,234.57."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StructField,
)

LINE_END = "\r\n"
_QUOTED_DELIMITER = '","'


def csv_header(fields: Iterable[StructField]) -> str:
    """Build the CSV header for `fields`, without a line terminator."""
    return ",".join('"' + field.name.replace('"', '""') + '"' for field in fields)


def csv_line(fields: Iterable[StructField]) -> Column:
    """Serialize a row as CSV, without a line terminator. Fields are formatted by type, and null becomes ""."""
    # Adjacent columns of one type share a loop. Unrolled, a wide table's generated code exceeds the JVM method limit.
    segments = [
        _join_cells(dtype, [field.name for field in group])
        for dtype, group in groupby(fields, lambda field: field.dataType)
    ]
    return F.concat(F.lit('"'), F.concat_ws(_QUOTED_DELIMITER, *segments), F.lit('"'))


def _join_cells(dtype: DataType, column_names: list[str]) -> Column:
    values = F.array(*("`" + name.replace("`", "``") + "`" for name in column_names))
    return F.array_join(
        F.transform(values, lambda value: _format_cell(value, dtype)),
        _QUOTED_DELIMITER,
        null_replacement="",
    )


def _format_cell(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, BooleanType):
        return value.cast("int").cast("string")
    if isinstance(dtype, IntegralType):
        return value.cast("string")
    if isinstance(dtype, FractionalType):
        # Round half away from zero first, because format_number uses half-even rounding.
        return F.format_number(F.round(value, 2), 2)
    return F.replace(value.cast("string"), F.lit('"'), F.lit('""'))
