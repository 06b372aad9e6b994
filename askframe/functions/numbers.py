"""Exact arithmetic on monetary amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide


def cents(amount: Column | str, precision: int = 18) -> Column:
    """Round an amount half up to two decimal places; null if it is non-finite or overflows ``precision``."""
    return (col(amount) if isinstance(amount, str) else amount).try_cast(
        f"decimal({precision},2)"
    )


def money(amount: Column, scale: int = 2) -> Column:
    """Cast an amount to the maximum-precision decimal type that all reports use for totals."""
    return amount.cast(f"decimal(38,{scale})")


def total(amount: Column | str, scale: int = 2) -> Column:
    """Aggregate the non-null amounts into an exact sum, or null if there are none."""
    return money(F.sum(amount), scale)


def sum_or_zero(amount: Column | str, scale: int = 2) -> Column:
    return money(zero_if_null(F.sum(amount)), scale)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def mean(amount: Column | str) -> Column:
    """Compute the mean as the exact sum divided by the count. ``avg`` would round a decimal mean to a few places."""
    return safe_divide(F.sum(amount), F.count(amount))


def truncating_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals exactly, truncating the quotient toward zero."""
    return call_function("div", dividend, divisor)


def rounded_percentage(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of a positive ``total_count``, rounded once, half up, to two decimal places."""
    basis_points = truncating_divide(count * 20_000 + total_count, total_count * 2)
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
