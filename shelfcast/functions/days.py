"""Expressions for day column names, day numbers, weeks, dates and load timestamps."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    dayofmonth,
    floor,
    greatest,
    least,
    lit,
    month,
    substr,
    year,
)

from shelfcast.domain import (
    CHRISTMAS_DAYS,
    FIRST_DATE,
    FIRST_DELIVERY_DUE,
    LAST_OBSERVED_DAY,
    LAST_OBSERVED_WEEK,
)
from shelfcast.functions.numbers import int_divide

SECONDS_PER_WEEK = 7 * 24 * 3600


def is_day_column(name: Column) -> Column:
    """Check whether a column name is d_ or D_ followed only by digits."""
    return name.rlike(r"^[dD]_[0-9]+\z")


def parse_day_number(name: Column) -> Column:
    """Parse N from a column name d_N, returning null if it overflows an int."""
    return substr(name, lit(3)).try_cast("int")


def is_observed_day_column(name: Column) -> Column:
    """Check whether a column name exactly matches an observed day, ignoring case. Never null."""
    is_canonical = name.rlike(r"^[dD]_[1-9][0-9]{0,8}\z")
    return coalesce(
        is_canonical & (parse_day_number(name) <= LAST_OBSERVED_DAY), lit(False)
    )


def day_to_week(day: Column) -> Column:
    """Convert a day number to its 0-based week index."""
    return int_divide(day - 1, 7)


def days_in_week(week: Column) -> Column:
    """Return the number of observed days in a delivery week: seven, except in the last week."""
    return least(lit(7), LAST_OBSERVED_DAY - 7 * week)


def day_to_date(day: Column) -> Column:
    """Convert a day number to a date."""
    return date_add(lit(FIRST_DATE.isoformat()).cast("date"), day - 1)


def date_to_day(date: Column) -> Column:
    """Convert a date to a day number."""
    return datediff(date, lit(FIRST_DATE.isoformat()).cast("date")) + 1


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def is_christmas(day: Column) -> Column:
    """Check whether a day number falls on 25 December."""
    return day.isin(*CHRISTMAS_DAYS)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching stored load timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a literal that, like stored load timestamps, is unaffected by the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, floored even when the difference is negative."""
    return floor((end - start).cast("decimal(24,6)")).cast("long")


def latest_due_week(as_of: Column) -> Column:
    """Return the latest week whose delivery is due by `as_of`, or -1 if none is due yet."""
    elapsed_weeks = floor(
        seconds_between(timestamp_ntz_literal(FIRST_DELIVERY_DUE), as_of)
        / SECONDS_PER_WEEK
    )
    return greatest(least(elapsed_weeks, lit(LAST_OBSERVED_WEEK)), lit(-1))
