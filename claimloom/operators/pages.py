"""Paginate ordered groups of any size so that each page is small enough to become one document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import floor_div
from claimloom.operators.changes import anti_join, semi_join
from claimloom.operators.running import with_balanced_slices, number_rows
from claimloom.plans.lineage import materialize_measured


def with_page_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Add a 1-based page number within each key, with at most `page_size` rows per page.

    Only keys that span multiple pages are sorted. Keys must not be null. `df` is scanned more than once, so it
    should be materialized.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    multi_page_keys, metrics = materialize_measured(
        key_counts.filter(F.col("_rows") > page_size), "long-keys", keys=F.count("*")
    )
    single_page_df = df.withColumn(output_col, F.lit(1).cast("bigint"))
    if not metrics["keys"]:
        return single_page_df
    sliced_df = with_balanced_slices(
        semi_join(df, multi_page_keys, keys), [*keys, *order]
    )
    numbered_df = number_rows(sliced_df, output_col, keys, order, [F.col("slice")])
    multi_page_df = numbered_df.select(
        *df.columns, (floor_div(F.col(output_col) - 1, page_size) + 1).alias(output_col)
    )
    return anti_join(single_page_df, multi_page_keys, keys).unionByName(multi_page_df)


def concat_page_text(
    text: Column | str, order: Sequence[str], separator: str = ""
) -> Column:
    """Return an aggregate expression that concatenates a page's text values, sorted by `order`."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order, text.alias("_text"))))["_text"],
        separator,
    )
