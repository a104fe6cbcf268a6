"""Detect days with sales far below the rolling median, which can indicate closures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr, lit, posexplode_outer

from shelfcast.functions.arrays import collect_dense_array, median
from shelfcast.functions.binding import evaluate_once
from shelfcast.functions.days import day_to_date, is_christmas

HALF_WINDOW_DAYS = 14

# Below a tenth of the rolling median a day counts as a closure; below half, as a low-sales day.
CLOSURE_FACTOR = 10
LOW_SALES_FACTOR = 2


def with_rolling_median(totals_df: DataFrame, *group_cols: str) -> DataFrame:
    """Add the centred 29-day rolling median of `units`, grouped by `group_cols`.

    The input has one row per day and group, so group size is bounded by the calendar length.
    """
    window_start_sql = f"greatest(d_num - {HALF_WINDOW_DAYS}, 1)"
    window_units_sql = f"slice(days, {window_start_sql}, d_num + {HALF_WINDOW_DAYS} + 1 - {window_start_sql})"
    rolling_median = median(array_compact("around"))
    return (
        totals_df.groupBy(*group_cols)
        .agg(collect_dense_array("d_num - 1", "units").alias("days"))
        .select(*group_cols, posexplode_outer("days").alias("index", "units"), "days")
        .filter("units is not null")
        .withColumn("d_num", col("index") + 1)
        .select(
            *group_cols,
            "d_num",
            "units",
            evaluate_once(expr(window_units_sql)).alias("around"),
        )
        .select(
            *group_cols,
            "d_num",
            "units",
            evaluate_once(rolling_median).alias("rolling_median"),
        )
    )


def is_low(factor: int) -> Column:
    """Return whether a day's units multiplied by `factor` are below its rolling median."""
    return col("units") * factor < col("rolling_median")


def detect_chain_anomalies(daily_df: DataFrame) -> DataFrame:
    """Return chain-wide units per date with their rolling median and an anomaly flag."""
    totals_df = daily_df.groupBy("d_num").agg(F.sum("units").alias("units"))
    return with_rolling_median(totals_df).select(
        day_to_date(col("d_num")).alias("date"),
        "units",
        "rolling_median",
        is_low(CLOSURE_FACTOR).alias("is_anomalous"),
        is_christmas(col("d_num")).alias("is_christmas"),
    )


def find_closure_candidates(daily_df: DataFrame, closures_df: DataFrame) -> DataFrame:
    """Return low-sales store-days, excluding Christmas, flagging suspected and known closures."""
    totals_df = daily_df.groupBy("store_id", "d_num").agg(F.sum("units").alias("units"))
    known_closures_df = closures_df.select(
        "store_id", "date", lit(True).alias("is_listed")
    ).distinct()
    return (
        with_rolling_median(totals_df, "store_id")
        .filter(is_low(LOW_SALES_FACTOR) & ~is_christmas(col("d_num")))
        .select(
            "store_id",
            day_to_date(col("d_num")).alias("date"),
            "units",
            "rolling_median",
            is_low(CLOSURE_FACTOR).alias("is_closure"),
        )
        .join(known_closures_df, ["store_id", "date"], "left")
        .fillna({"is_listed": False})
    )
