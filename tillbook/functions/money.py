"""Arithmetic on monetary amounts, which are stored as doubles with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit


def to_money(amount: Column | str) -> Column:
    """Round the amount to two decimal places."""
    return F.round(amount, 2)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum a group's amounts and round to two decimal places; return zero if there are none."""
    return to_money(zero_if_null(F.sum(amount)))


def cents(amount: Column | str) -> Column:
    """Convert the amount to integer cents for exact comparisons, rounding half away from zero."""
    return F.round(zero_if_null(amount) * 100).cast("long")


def to_wide_cents(amount: Column | str) -> Column:
    """Convert the amount like :func:`cents`, but to ``decimal(38, 0)``.

    This avoids overflow when a card or account number was misread as a total.
    """
    return F.round(zero_if_null(amount) * 100).cast("decimal(38, 0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division; ``/`` casts to double and loses precision on large values."""
    return call_function("div", dividend, divisor)
