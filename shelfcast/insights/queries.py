"""Profiling, aggregation and sales effect queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.dataset import RetailData
from shelfcast.insights import effects, profiles, totals
from shelfcast.operators.calendar import build_fiscal_weeks
from shelfcast.operators.history import repartition_by_store, explode_daily_rows


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each series: observed, missing and zero days, total and max units, and sale dates."""
    return profiles.profile_series(RetailData(spark, folder).histories)


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per department, series with a year of history and those priced before any sale."""
    return profiles.compute_coverage(RetailData(spark, folder).priced)


def store_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return total units and the number of reporting series per store and date."""
    return totals.aggregate_store_days(
        explode_daily_rows(repartition_by_store(RetailData(spark, folder).histories))
    )


def hierarchy_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly units and revenue at chain, state, store, category and department level."""
    data = RetailData(spark, folder)
    return totals.aggregate_weekly_hierarchy(
        data.priced, build_fiscal_weeks(data["calendar"])
    )


def annual_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly growth and active series per store and chain-wide, to reveal level shifts."""
    data = RetailData(spark, folder)
    return totals.compute_yoy_growth(data.histories, data.days)


def approx_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of series with sales in each month and year, per state and chain-wide."""
    data = RetailData(spark, folder)
    return totals.active_series(data.histories, data.days)


def snap_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sales lift on SNAP (food benefit) days, per state and category."""
    data = RetailData(spark, folder)
    return effects.compute_snap_lift(data.series, data.days)


def event_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sales lift for each calendar event, per category."""
    data = RetailData(spark, folder)
    return effects.compute_event_lift(data.series, data.days)


def price_drop_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales in price-drop and unchanged-price weeks to test for a promotional effect."""
    return effects.compute_price_drop_response(RetailData(spark, folder).series)


def moving_holiday_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report which events are misaligned under a 364-day lag."""
    return effects.compute_event_alignment(RetailData(spark, folder).days)
