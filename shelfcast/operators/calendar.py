"""Calendar and date dimensions. With one row per day, they are always safe to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    date_sub,
    dayofmonth,
    expr,
    quarter,
    when,
)

from shelfcast.domain import LAST_OBSERVED_DAY, STATES, YEAR_DAYS
from shelfcast.functions.days import (
    date_key,
    parse_day_number,
    is_christmas,
    day_to_week,
)

EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")
SNAP_FLAGS = {state: f"is_snap_{state.lower()}" for state in STATES}

# wday counts from 1 on Saturday.
SATURDAY, SUNDAY = 1, 2


def build_calendar_days(calendar_df: DataFrame) -> DataFrame:
    """Add the day number and the flags that depend only on the date to the calendar."""
    day = parse_day_number(col("d"))
    return calendar_df.withColumns(
        {
            "d_num": day,
            "is_event_day": col("event_name_1").isNotNull(),
            **{
                flag: col(flag.removeprefix("is_")) == 1 for flag in SNAP_FLAGS.values()
            },
            "is_christmas_closed": is_christmas(day),
            "is_forecast_horizon": day > LAST_OBSERVED_DAY,
        }
    )


def build_fiscal_weeks(calendar_df: DataFrame) -> DataFrame:
    """Map each fiscal week code to a `week` index, which unlike the code supports arithmetic."""
    week_starts_df = calendar_df.filter(col("wday") == SATURDAY)
    return week_starts_df.select(
        "wm_yr_wk", day_to_week(parse_day_number(col("d"))).alias("week")
    )


def is_snap() -> Column:
    """Return whether SNAP benefits are paid in the row's state. Requires a calendar join."""
    return coalesce(
        *(
            when(col("state_id") == state, col(flag))
            for state, flag in SNAP_FLAGS.items()
        )
    )


def event_names() -> Column:
    """Return an array of a calendar day's distinct event names (zero to two)."""
    return array_distinct(array_compact(array("event_name_1", "event_name_2")))


def build_date_dimension(days_df: DataFrame) -> DataFrame:
    """Build one row per date, with its fiscal week, events and the same weekday a year earlier."""
    date, day = col("date"), col("d_num")
    prior_year_date = date_sub(date, YEAR_DAYS)
    return days_df.select(
        date_key(date).alias("date_key"),
        "date",
        "d",
        "d_num",
        "wm_yr_wk",
        expr("int(wm_yr_wk div 100) + 1900").alias("wm_fiscal_year"),
        expr("int(wm_yr_wk % 100)").alias("wm_week_of_year"),
        (day_to_week(day) + 1).alias("week_seq"),
        "weekday",
        "wday",
        col("wday").isin(SATURDAY, SUNDAY).alias("is_weekend"),
        dayofmonth(date).alias("day_of_month"),
        "month",
        quarter(date).alias("quarter"),
        "year",
        *EVENT_COLUMNS,
        "is_event_day",
        expr("int(event_name_1 is not null) + int(event_name_2 is not null)").alias(
            "n_events"
        ),
        "is_christmas_closed",
        "is_forecast_horizon",
        prior_year_date.alias("date_ly_364"),
        when(day > YEAR_DAYS, date_key(prior_year_date)).alias("date_key_ly_364"),
    )


def build_date_state_dimension(days_df: DataFrame) -> DataFrame:
    """Build one row per date and state, flagging whether food benefits (SNAP) are paid."""
    snap_cols = [col(flag).alias(state) for state, flag in SNAP_FLAGS.items()]
    wide_df = days_df.select(date_key(col("date")).alias("date_key"), *snap_cols)
    return wide_df.unpivot("date_key", list(STATES), "state_id", "is_snap")
