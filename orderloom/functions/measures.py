"""Sales measures in exact decimal arithmetic. Null operands produce null results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnull, lit, try_divide, when

from orderloom.functions.text import as_column

CENT = Decimal("0.01")
AMOUNT_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(10,6)"
TOTAL_TYPE = "decimal(28,4)"

# Line amount fields in order of precedence, from fully discounted to undiscounted.
NET_FIELDS = ("share_favourable_after_fee", "divide_sell_total", "sell_total")


def net_amount(*amounts: Column | str) -> Column:
    """Return a line's net amount: the first non-null of ``amounts`` (default ``NET_FIELDS``).

    Zero is a valid amount, e.g. for gifts, and does not fall through to the next one.
    """
    return coalesce(*(amounts or NET_FIELDS))


def allocated_unit_price(net: Column, quantity: Column | str) -> Column:
    """Return the net amount per ordered unit, or null if the quantity is zero."""
    return try_divide(net, as_column(quantity)).try_cast(AMOUNT_TYPE)


def gross_profit(net: Column, cost: Column | str) -> Column:
    """Return the net amount minus the total line cost. A null cost is never treated as zero."""
    return (net - as_column(cost)).try_cast(AMOUNT_TYPE)


def gross_profit_rate(profit: Column, net: Column) -> Column:
    """Return profit as a fraction of the net amount, or null if the net amount is zero."""
    return try_divide(profit, net).try_cast(RATE_TYPE)


def or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is zero."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def amounts_differ(amount: Column | str, other: Column | str) -> Column:
    """Check whether two amounts differ by more than a cent; null if either is null."""
    return F.abs(as_column(amount) - as_column(other)) > lit(CENT)


def change_type(old_col: str, new_col: str) -> Column:
    """Classify a change in amount as added, removed or changed, treating null as absent."""
    return (
        when(isnull(old_col), "added")
        .when(isnull(new_col), "removed")
        .otherwise("changed")
    )


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient of two decimals, truncated towards zero."""
    return call_function("div", dividend, divisor)


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide a weighted sum of amounts by a positive total, rounding to ``AMOUNT_TYPE``.

    At this precision, Spark's decimal division keeps only six places, and rounding again to four can
    be off by one in the last digit. Integer division lets us round once, with ties away from zero.
    """
    unscaled = divide_truncated(F.abs(dividend) * 20_000 + divisor, divisor * 2)
    signed = when(dividend < 0, -unscaled).otherwise(unscaled)
    return (signed.cast("decimal(19,0)") / 10_000).try_cast(AMOUNT_TYPE)


def is_finite(number: Column | str) -> Column:
    """Check whether a float is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(number) < float("inf")
