"""Line-based parsing of uploads: value lists, irregular files, and line-ending profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.text import (
    map_values,
    count_occurrences,
    strip_byte_order_mark,
)
from claimloom.sources.uploads import Uploads

_TERMINATORS = {"CRLF": "\r\n", "LF": "\n", "CR": "\r"}


def parse_list_values(uploads: Uploads, *file_columns: str) -> DataFrame:
    """Return the `file_path` and trimmed `value` of each line, skipping blank lines and any that equal the header."""
    value = F.trim("line")
    is_header = F.col("has_header") & (value == F.col("opening_line"))
    return (
        uploads.lines()
        .filter((value != "") & ~is_header)
        .select("file_path", *file_columns, value.alias("value"))
    )


def get_requested_claim_numbers(uploads: Uploads) -> DataFrame:
    """Return the distinct `claim_ud` values in all lists. Headers are kept in case they are actually claim numbers."""
    return (
        uploads.lines()
        .select(F.trim("line").alias("claim_ud"))
        .filter(F.col("claim_ud") != "")
        .distinct()
    )


def split_raw_lines(uploads: Uploads) -> DataFrame:
    """Split each file on its detected line terminator and return the trimmed, non-blank lines.

    Other line breaks are preserved within the line, and only line 1 can be a header.
    """
    content = F.col("content")
    line_break = map_values(F.col("terminator"), _TERMINATORS)
    has_crlf = content.contains("\r\n")
    has_lf = content.contains("\n")
    lines = F.split("text", line_break)
    text_df = uploads.files().withColumn(
        "terminator", _detect_terminator(has_crlf, has_lf)
    )
    text_df = text_df.withColumns(
        {"text": strip_byte_order_mark(content), "lines_before": F.lit(0)}
    )
    if large_files := uploads.long_files():
        terminator = _detect_terminator(F.bool_or(has_crlf), F.bool_or(has_lf)).alias(
            "terminator"
        )
        terminators_df = (
            large_files.read()
            .groupBy("file_path")
            .agg(terminator)
            .withColumn("line_break", line_break)
        )
        text_df = text_df.unionByName(
            large_files.ending_at(terminators_df).numbered(lines).read(),
            allowMissingColumns=True,
        )
    line_no = F.col("lines_before").cast("bigint") + F.col("index") + 1
    exploded_lines = F.posexplode(lines).alias("index", "piece")
    return (
        text_df.select(
            "file_path", "has_header", "terminator", "lines_before", exploded_lines
        )
        .filter(~F.col("has_header") | (line_no > 1))
        .select(
            "file_path",
            line_no.alias("line_no"),
            "terminator",
            F.trim("piece").alias("value"),
        )
        .filter(F.col("value") != "")
    )


def profile_line_endings(uploads: Uploads) -> DataFrame:
    """Return each file's length, CRLF count, total LF and CR counts, and first 500 characters.

    Unreadable files are included with null metrics.
    """
    content = F.col("content")
    counts = {"file_length": F.length(content).cast("bigint")}
    counts |= {
        f"{name.lower()}_count": count_occurrences(content, text)
        for name, text in _TERMINATORS.items()
    }
    metrics = {**counts, "first_500": F.substring(content, 1, 500)}
    profile_df = uploads.files().withColumns(metrics).select("file_path", *metrics)
    if large_files := uploads.long_files():
        agg_exprs = [
            *(F.sum(name).alias(name) for name in counts),
            F.min_by("first_500", "block").alias("first_500"),
        ]
        profile_df = profile_df.unionByName(
            large_files.read().withColumns(metrics).groupBy("file_path").agg(*agg_exprs)
        )
    unreadable_df = uploads.unreadable()
    return (
        profile_df
        if unreadable_df is None
        else profile_df.unionByName(unreadable_df, allowMissingColumns=True)
    )


def _detect_terminator(has_crlf: Column, has_lf: Column) -> Column:
    return F.when(has_crlf, "CRLF").when(has_lf, "LF").otherwise("CR")
