"""String comparison, value mapping and splitting helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def differs(left: Column, right: Column) -> Column:
    """Check whether two strings differ, treating null as an empty string. The result is never null."""
    return F.coalesce(left, F.lit("")) != F.coalesce(right, F.lit(""))


def normalize_for_comparison(text: Column) -> Column:
    """Lowercase and trim trailing spaces to match a case-insensitive database collation."""
    return F.lower(F.rtrim(text))


def map_values(code: Column, mapping: Mapping) -> Column:
    """Look up `code` in a small mapping of literals, returning null for unmapped codes."""
    return F.coalesce(
        *(F.when(code == key, F.lit(value)) for key, value in mapping.items()),
        F.lit(None),
    )


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this does not ignore a trailing line terminator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def escape_regex(text: Column) -> Column:
    """Escape `text` so that it matches literally in a regex."""
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the non-overlapping occurrences of `substring` in `text`."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("bigint")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark (BOM), if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_lines(text: Column) -> Column:
    """Split text into lines on CRLF, LF or CR."""
    return F.split(text, r"\r\n?|\n")
