"""Weekly prices. A product has no price until a store stocks it, so the first marks its launch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    struct,
)

from shelfcast.domain import SERIES_KEYS
from shelfcast.functions.arrays import collect_dense_array, median
from shelfcast.functions.codes import has_series_keys
from shelfcast.functions.days import day_to_date, day_to_week
from shelfcast.operators.calendar import build_fiscal_weeks
from shelfcast.session import repartition_scan

EXTREME_PRICE_FACTOR = 5


def get_weekly_prices(sell_prices_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per series and calendar week, keeping the highest positive price.

    Nearly every group has a single row, so map-side aggregation would only hold a whole input split
    in memory. The result is partitioned by series to match the downstream aggregation.
    """
    valid_df = sell_prices_df.filter(has_series_keys() & (col("sell_price") > 0))
    return (
        repartition_scan(
            valid_df.join(broadcast(build_fiscal_weeks(calendar_df)), "wm_yr_wk"),
            *SERIES_KEYS
        )
        .groupBy(*SERIES_KEYS, "week")
        .agg(
            F.max("wm_yr_wk").alias("wm_yr_wk"), F.max("sell_price").alias("sell_price")
        )
    )


def with_launch_week(prices_df: DataFrame) -> DataFrame:
    """Add `launch_wm_yr_wk`, the series' first priced fiscal week, to each weekly price."""
    return prices_df.withColumn(
        "launch_wm_yr_wk", F.min("wm_yr_wk").over(Window.partitionBy(*SERIES_KEYS))
    )


def with_prices(series_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add `launch_week` and the weekly array `prices` to each series; null if never priced."""
    series_prices_df = prices_df.groupBy(*SERIES_KEYS).agg(
        F.min("week").alias("launch_week"),
        collect_dense_array("week", "sell_price").alias("prices"),
    )
    # Use a sort-merge join: both sides grow with the data and are already partitioned by series.
    return series_df.join(series_prices_df.hint("merge"), list(SERIES_KEYS), "left")


def price_on(day: Column) -> Column:
    """Return the series' price for a day's week. Unpriced weeks are null, never forward-filled."""
    return get("prices", day_to_week(day))


def compute_price_spans(prices_df: DataFrame) -> DataFrame:
    """Compute each series' first and last priced week (1-based) and the gap weeks between them."""
    first_week = F.min("week")
    last_week = F.max("week")
    num_weeks = count("*")
    return prices_df.groupBy("store_id", "item_id").agg(
        day_to_date(7 * first_week + 1).alias("launch_date"),
        (first_week + 1).alias("first_seq"),
        (last_week + 1).alias("last_seq"),
        num_weeks.alias("n_weeks"),
        (last_week - first_week + 1 - num_weeks).alias("n_gap_weeks"),
    )


def with_outlier_flags(prices_df: DataFrame) -> DataFrame:
    """Add the series median to each weekly price, and flag prices far from it or of one cent."""
    weekly_prices = collect_list(struct("wm_yr_wk", "sell_price"))
    series_prices_df = prices_df.groupBy("store_id", "item_id").agg(
        weekly_prices.alias("weeks"),
        median(weekly_prices["sell_price"]).cast("decimal(11,3)").alias("median_price"),
    )
    price = col("sell_price")
    median_price = col("median_price")
    is_too_high = price > median_price * EXTREME_PRICE_FACTOR
    is_too_low = price * EXTREME_PRICE_FACTOR < median_price
    return series_prices_df.select(
        "store_id", "item_id", inline("weeks"), "median_price"
    ).withColumns(
        {
            "is_extreme": is_too_high | is_too_low,
            "is_one_cent": expr("sell_price = 0.01"),
        }
    )
