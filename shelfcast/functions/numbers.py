"""Arithmetic expressions that behave the same with and without ANSI mode."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    ln,
    try_divide,
)

from shelfcast.functions.binding import bind_value


def int_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division of a non-negative value, returning an int."""
    return call_function("div", dividend, lit(divisor)).cast("int")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value` over a group, returning 0 if the group is empty or all null."""
    return coalesce(F.sum(value), lit(0))


def square(value: Column | str) -> Column:
    """Square as a double to avoid overflow on bad input, such as a barcode entered as units."""
    value = _to_double(value)
    return value * value


def count_duplicated_values(value_sql: str, candidates: Iterable[int]) -> Column:
    """Count how many of a small set of `candidates` for `value_sql` occur more than once per group.

    With the day of the week as `value_sql`, this finds duplicate days while shuffling one row per
    week instead of one per day.
    """
    return expr(
        " + ".join(
            f"bigint(count_if({value_sql} = {candidate}) > 1)"
            for candidate in candidates
        )
    )


def percentile_rank(count: Column, percent: Column) -> Column:
    """Return a percentile's 1-based rank among `count` values: ceil(count * percent / 100)."""
    return call_function("div", count.cast("long") * percent + 99, lit(100))


def digamma(value: Column) -> Column:
    """Compute the derivative of log-gamma for positive values, accurate to about 1e-10.

    The recurrence relation shifts the argument up by six, where the asymptotic series is accurate.
    """
    shift = 6

    def asymptotic_expansion(x: Column) -> Column:
        tail = bind_value(
            1 / (x * x),
            lambda s: s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240))),
        )
        return ln(x) - 0.5 / x - tail

    def apply_recurrence(x: Column) -> Column:
        return bind_value(x + shift, asymptotic_expansion) - sum(
            1 / (x + step) for step in range(shift)
        )

    return bind_value(value, apply_recurrence)


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
