"""Exact decimal sums and integer division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,4)"


def sum_money(amount: Column | str) -> Column:
    """Sum an amount as an exact decimal, ignoring nulls. Return 0 for empty or all-null input."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount.cast(MONEY_TOTAL_TYPE)), F.lit(0).cast(MONEY_TOTAL_TYPE)
    )


def sum_money_columns(*columns: str) -> list[Column]:
    """Apply `sum_money` to each column, preserving the column names."""
    return [sum_money(column).alias(column) for column in columns]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
