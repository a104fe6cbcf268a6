"""Effects of SNAP days, events and price drops on sales, used to guide feature selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    date_format,
    explode,
    explode_outer,
    expr,
    lit,
    sequence,
    when,
)

from shelfcast.domain import LAST_OBSERVED_WEEK, YEAR_DAYS
from shelfcast.functions.numbers import ratio, sum_or_zero
from shelfcast.operators.calendar import event_names, is_snap
from shelfcast.operators.history import explode_daily_rows, week_total

PRICE_DROP_PERCENT = 5


def compute_snap_lift(series: DataFrame, days: DataFrame) -> DataFrame:
    """Compare mean units on open SNAP days with all other open days, per state and category."""
    return (
        _aggregate_open_days(series, days, "state_id", "cat_id")
        .groupBy("state_id", "cat_id")
        .agg(
            sum_or_zero(when(is_snap(), col("n_rows"))).alias("snap_rows"),
            sum_or_zero(when(~is_snap(), col("n_rows"))).alias("other_rows"),
            _mean_units(is_snap()).alias("snap_mean"),
            _mean_units(~is_snap()).alias("other_mean"),
        )
        .withColumn("lift", ratio("snap_mean", "other_mean") - 1)
    )


def compute_event_lift(series: DataFrame, days: DataFrame) -> DataFrame:
    """Compare mean units on open event days with open non-event days, per event and category."""
    event_stats = (
        _aggregate_open_days(series, days, "cat_id")
        .withColumn("event_name", explode_outer(event_names()))
        .groupBy("event_name", "cat_id")
        .agg(
            F.sum("n_rows").alias("event_rows"),
            _mean_units(lit(True)).alias("event_mean"),
        )
    )
    non_event_mean = when(col("event_name").isNull(), col("event_mean"))
    return (
        event_stats.withColumn(
            "control_mean", F.max(non_event_mean).over(Window.partitionBy("cat_id"))
        )
        .filter("event_name is not null")
        .withColumn("lift", ratio("event_mean", "control_mean") - 1)
    )


def compute_price_drop_response(
    series: DataFrame, drop_percent: int = PRICE_DROP_PERCENT
) -> DataFrame:
    """Compare the week-over-week change in units for price drops and flat prices, per category.

    Both weeks must have a price and seven open days.
    """
    weeks = series.withColumn(
        "week", explode(sequence(lit(1), lit(LAST_OBSERVED_WEEK)))
    )
    price = expr("get(prices, week)")
    previous_price = expr("get(prices, week - 1)")
    is_drop = 100 * price <= (100 - drop_percent) * previous_price
    week_pairs = weeks.select(
        "cat_id",
        when(price == previous_price, "control")
        .when(is_drop, "drop")
        .alias("week_type"),
        week_total("open_units", "week").alias("units"),
        week_total("open_units", "week - 1").alias("previous_units"),
    )
    return (
        week_pairs.dropna()
        .groupBy("cat_id", "week_type")
        .agg(
            count("*").alias("n_weeks"),
            F.sum("units").alias("units"),
            F.sum("previous_units").alias("previous_units"),
        )
        .withColumn("ratio", ratio("units", "previous_units"))
    )


def compute_event_alignment(days: DataFrame) -> DataFrame:
    """Count, per event, how often a 364-day lag falls on the same event."""
    events = (
        days.withColumn("event_name", explode(event_names()))
        .groupBy("event_name")
        .agg(
            collect_set("d_num").alias("days"),
            collect_set(date_format("date", "MM-dd")).alias("dates"),
        )
    )
    shifted_days_sql = f"transform(days, day -> day + {YEAR_DAYS})"
    return events.selectExpr(
        "event_name",
        "bigint(size(days)) as n_days",
        f"bigint(size(filter(days, day -> day > {YEAR_DAYS}))) as n_comparable",
        f"bigint(size(array_intersect(days, {shifted_days_sql}))) as n_aligned",
        "size(dates) > 1 as is_moving",
    )


def _aggregate_open_days(
    series: DataFrame, days: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate row counts and units per day and `group_cols` before joining the calendar."""
    return (
        explode_daily_rows(series, *group_cols, of="open_units")
        .groupBy(*group_cols, "d_num")
        .agg(count("*").alias("n_rows"), F.sum("units").alias("units"))
        .join(broadcast(days), "d_num")
    )


def _mean_units(condition: Column) -> Column:
    return ratio(
        F.sum(when(condition, col("units"))), F.sum(when(condition, col("n_rows")))
    )
