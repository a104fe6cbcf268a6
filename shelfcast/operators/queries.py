"""Queries for cleaned sales, prices, dimensions and stock-outs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.dataset import RetailData
from shelfcast.domain import SERIES_KEYS
from shelfcast.functions.days import day_to_date
from shelfcast.operators import calendar, cells, prices, stockouts


def sales_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the wide weekly sales files to one raw row per day cell."""
    long_df = cells.explode_day_cells(RetailData(spark, input_dir)["sales_raw"])
    return long_df.drop("_source_row").withColumnRenamed("units", "sales")


def prices_with_launch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one price per series and fiscal week, with the series' launch week."""
    prices_df = prices.with_launch_week(RetailData(spark, input_dir).prices)
    return prices_df.select(
        "store_id", "item_id", "wm_yr_wk", "sell_price", "launch_wm_yr_wk"
    )


def price_span(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each series' launch date, first and last priced week, and number of gap weeks."""
    return prices.compute_price_spans(RetailData(spark, input_dir).prices)


def price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly prices more than 5x above or below the series median, and one-cent prices."""
    flagged_df = prices.with_outlier_flags(RetailData(spark, input_dir).prices)
    return flagged_df.filter("is_extreme or is_one_cent")


def dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the date dimension, with fiscal weeks, events and the same weekday a year earlier."""
    return calendar.build_date_dimension(RetailData(spark, input_dir).days)


def dim_date_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the food benefit (SNAP) flags, as one row per date and state."""
    return calendar.build_date_state_dimension(RetailData(spark, input_dir).days)


def causal_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active day with rolling and cumulative statistics over strictly earlier days."""
    days_df = stockouts.with_demand_stats(
        stockouts.active_days(RetailData(spark, input_dir).series)
    )
    stat_cols = ("days_56", "units_56", "days_hist", "units_hist", "units_sq_hist")
    return days_df.select(
        *SERIES_KEYS, day_to_date(col("d_num")).alias("date"), "units", *stat_cols
    )


def zero_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every run of zero-sales days, with the demand rate and dispersion before it."""
    runs_df = stockouts.find_zero_runs(RetailData(spark, input_dir).series)
    return runs_df.drop(*stockouts.RUN_CONTEXT_COLUMNS, *stockouts.FLAG_COLUMNS)


def stockout_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the days of zero runs flagged by the conservative or the negative binomial rule."""
    return stockouts.get_stockout_days(RetailData(spark, input_dir).series)


def stockout_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the days, runs and series flagged by each stock-out rule."""
    return stockouts.summarize_stockouts(RetailData(spark, input_dir).series)


def lost_sales_upper_bound(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate an upper bound on the units lost to suspected stock-outs, per store and rule."""
    return stockouts.estimate_lost_sales(RetailData(spark, input_dir).series)


def impute_stockout_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute suspected stock-out days with the prior demand rate, so they don't mask later ones."""
    return stockouts.imputed_days(RetailData(spark, input_dir).series)
