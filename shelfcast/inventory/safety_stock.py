"""Safety stock estimated as a percentile of historical lead-time forecast errors.

Most series sell intermittently, so their errors are neither normal nor independent from day to
day, and the textbook z * sigma * sqrt(L) doesn't hold. The empirical percentile is
distribution-free.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.domain import HOLDOUT_START, HORIZON_START, SERIES_KEYS, WINDOW_DAYS
from shelfcast.forecasting.windows import blocks, add_lead_time_blocks
from shelfcast.functions.arrays import percentile_of_sorted
from shelfcast.functions.binding import evaluate_once, bind_value
from shelfcast.functions.numbers import percentile_rank, ratio, sum_or_zero
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.prices import price_on
from shelfcast.session import materialize, enable_skew_split, repartition_by_keys

LEAD_DAYS = (3, 7, 14)
BASE_LEAD_DAYS = 7
SERVICE_LEVEL_PERCENTS = (90, 95, 98)

# Assumed annual holding cost, as a fraction of stock value.
ANNUAL_HOLDING_RATE = 0.25

# Floating-point rounding can make a forecast error slightly exceed an equal safety stock.
FLOAT_TOLERANCE = 1e-6

# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def add_price_on_day(series: DataFrame, day: int) -> DataFrame:
    """Add `price`, the series' price in the week of `day`, which is used to value its stock."""
    return series.withColumn("price", price_on(lit(day)))


def compute_reorder_points(windows: DataFrame) -> DataFrame:
    """Compute the horizon's reorder point per model, series, lead time and service target.

    The reorder point is forecast lead-time demand plus safety stock. Requires a `price` column.
    """
    history = (
        add_lead_time_blocks(windows, LEAD_DAYS)
        .groupBy("model", *SERIES_KEYS, "lead_days")
        .agg(
            collect_sorted_errors(lit(True)).alias("errors"),
            value_in_window(HORIZON_START, "lead_demand"),
            value_in_window(HORIZON_START, "price"),
        )
        .filter("lead_demand is not null and size(errors) > 0")
    )
    stock = col("safety_stock")
    return explode_service_levels(history, "errors").select(
        "model",
        *SERIES_KEYS,
        "lead_days",
        "service_pct",
        size("errors").cast("long").alias("n_blocks"),
        col("lead_demand").cast("decimal(24,3)").alias("lead_demand"),
        stock.cast("decimal(24,3)").alias("safety_stock"),
        (col("lead_demand") + stock).cast("decimal(24,3)").alias("reorder_point"),
        (stock * col("price")).cast("decimal(35,5)").alias("stock_value"),
    )


def pooled_stock(windows: DataFrame, *segment_cols: str) -> DataFrame:
    """Compute exact percentiles of weekly errors, pooled across series per model and segment."""
    group_cols = ["model", *segment_cols]
    series_errors = (
        add_lead_time_blocks(windows, [BASE_LEAD_DAYS])
        .groupBy(*group_cols, *SERIES_KEYS)
        .agg(collect_sorted_errors(lit(True)).alias("errors"))
    )
    safety_stocks = compute_pooled_percentiles(
        series_errors, group_cols, SERVICE_LEVEL_PERCENTS
    )
    return safety_stocks.withColumn(
        "safety_stock", col("safety_stock").cast("decimal(24,3)")
    )


def compute_pooled_percentiles(
    series_errors: DataFrame, group_cols: list[str], percents: Sequence[int]
) -> DataFrame:
    """Compute `safety_stock` as the exact percentile of `errors` per group and `service_pct`.

    One group can hold most of the data, so groups are never collected into a single task. Instead,
    this builds a histogram of errors, computes cumulative counts over range partitions, and selects
    the error whose cumulative count reaches the percentile rank.
    """
    histogram = (
        series_errors.select(*group_cols, posexplode("errors").alias("index", "error"))
        .groupBy(*group_cols, "error")
        .agg(expr("count(*) as n"), expr("count_if(index = 0) as new_series"))
    )
    histogram = materialize(repartition_by_keys(histogram, *group_cols, "error"))
    cumulative_counts = with_running_totals(
        histogram, [*group_cols, "error"], so_far=col("n")
    )
    group_stats = cumulative_counts.groupBy(*group_cols).agg(
        expr("min(so_far - n) as start"),
        expr("sum(new_series) as n_series"),
        expr("sum(n) as n_blocks"),
    )
    target_rank = col("start") + percentile_rank(col("n_blocks"), col("service_pct"))
    return (
        cumulative_counts.join(enable_skew_split(group_stats), group_cols)
        .withColumn("service_pct", explode(lit(list(percents))))
        .filter(target_rank.between(col("so_far") - col("n") + 1, col("so_far")))
        .selectExpr(
            *group_cols, "service_pct", "n_series", "n_blocks", "error as safety_stock"
        )
    )


def compute_approx_store_safety_stock(windows: DataFrame) -> DataFrame:
    """Compute approximate weekly error percentiles per model and store, with an ALL rollup."""
    quantiles = [percent / 100 for percent in SERVICE_LEVEL_PERCENTS]
    approx_percentiles = percentile_approx(
        col("error").cast("double"), quantiles, SKETCH_ACCURACY
    )
    store_stats = (
        blocks(windows, [BASE_LEAD_DAYS])
        .groupingSets([["model", "store_id"], ["model"]], "model", "store_id")
        .agg(count("*").alias("n_blocks"), approx_percentiles.alias("stocks"))
    )
    return store_stats.select(
        "*", posexplode("stocks").alias("index", "safety_stock")
    ).select(
        "model",
        coalesce("store_id", lit("ALL")).alias("store_id"),
        get(lit(list(SERVICE_LEVEL_PERCENTS)), "index").alias("service_pct"),
        "n_blocks",
        "safety_stock",
    )


def compute_rolling_service_level(windows: DataFrame) -> DataFrame:
    """Compute the service level per model and window, sizing stock from completed prior windows."""
    prior_windows_spec = (
        Window.partitionBy(*SERIES_KEYS, "model", "lead_days")
        .orderBy("first_day")
        .rangeBetween(Window.unboundedPreceding, -WINDOW_DAYS)
    )
    backtest_windows = (
        add_lead_time_blocks(windows, LEAD_DAYS)
        .withColumn("errors", array_compact("errors"))
        .withColumn("earlier", collect_list("errors").over(prior_windows_spec))
        .withColumn("earlier", evaluate_once(sort_array(flatten("earlier"))))
        .filter("size(errors) > 0 and size(earlier) > 0")
    )
    return (
        explode_service_levels(backtest_windows, "earlier", served_among="errors")
        .groupBy("model", "first_day", "lead_days", "service_pct")
        .agg(
            F.sum(size("errors")).alias("n_blocks"), F.sum("n_served").alias("n_served")
        )
        .withColumn("service_level", ratio("n_served", "n_blocks"))
    )


def evaluate_holdout_safety_stock(windows: DataFrame, *extra_cols: str) -> DataFrame:
    """Estimate safety stock per model and series before the holdout and evaluate it on the holdout.

    Requires a `price` column. `extra_cols` are passed through and must be constant within each
    model and series.
    """
    history = (
        add_lead_time_blocks(windows, LEAD_DAYS)
        .groupBy("model", *extra_cols, *SERIES_KEYS, "lead_days")
        .agg(
            collect_sorted_errors(col("first_day") < HOLDOUT_START).alias("earlier"),
            collect_sorted_errors(col("first_day") == HOLDOUT_START).alias("holdout"),
            value_in_window(HOLDOUT_START, "price"),
        )
        .filter("size(earlier) > 0")
    )
    safety_stocks = explode_service_levels(
        history, "earlier", served_among="holdout", tolerance=FLOAT_TOLERANCE
    )
    return safety_stocks.withColumn("n_blocks", size("holdout")).drop(
        "earlier", "holdout"
    )


def service_curve(safety_stocks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate `evaluate_holdout_safety_stock` output into service level and stock per group."""
    return (
        safety_stocks.filter("n_blocks > 0")
        .groupBy(*group_cols, "lead_days", "service_pct")
        .agg(
            count("*").alias("n_series"),
            ratio(F.sum("n_served"), F.sum("n_blocks")).alias("service_level"),
            F.sum("safety_stock").alias("stock_units"),
            sum_or_zero(col("safety_stock") * col("price")).alias("stock_value"),
        )
    )


def compute_holding_costs(
    safety_stocks: DataFrame, rate: float = ANNUAL_HOLDING_RATE
) -> DataFrame:
    """Compute the annual holding cost at `rate` and the achieved service level per `method`.

    Takes the output of `evaluate_holdout_safety_stock`. Negative stock is clipped to zero so that
    series cannot offset each other. `cost_vs_mean28` is the cost ratio to that baseline, using only
    the series evaluated for both methods.
    """
    is_benchmark = col("is_baseline") & (col("method") == "mean28")
    series_target_spec = Window.partitionBy(*SERIES_KEYS, "lead_days", "service_pct")
    value = col("value")
    benchmark = col("benchmark")
    cost_ratio = ratio(F.sum(when(benchmark.isNotNull(), value)), F.sum(benchmark))
    return (
        safety_stocks.filter("n_blocks > 0")
        .withColumn("held", greatest("safety_stock", lit(0.0)))
        .withColumn("value", coalesce(col("held") * col("price"), lit(0.0)))
        .withColumn(
            "benchmark", F.max(when(is_benchmark, value)).over(series_target_spec)
        )
        .groupBy("method", "is_baseline", "lead_days", "service_pct")
        .agg(
            count("*").alias("n_series"),
            ratio(F.sum("n_served"), F.sum("n_blocks")).alias("service_level"),
            F.sum("held").alias("held_units"),
            F.sum(value).alias("held_value"),
            (rate * F.sum(value)).alias("yearly_cost"),
            when(rate * F.sum(benchmark) >= FLOAT_TOLERANCE, cost_ratio).alias(
                "cost_vs_mean28"
            ),
        )
    )


def collect_sorted_errors(condition: Column) -> Column:
    """Collect the non-null errors of the windows matching `condition` into a sorted array.

    Aggregate per model and series, where the calendar keeps the number of windows small.
    """
    errors = flatten(collect_list(when(condition, col("errors"))))
    return sort_array(array_compact(errors))


def value_in_window(first_day: int, column: str) -> Column:
    return F.max(when(col("first_day") == first_day, col(column))).alias(column)


def explode_service_levels(
    df: DataFrame,
    errors_col: str,
    served_among: str | None = None,
    tolerance: float = 0,
    percents: Sequence[int] = SERVICE_LEVEL_PERCENTS,
) -> DataFrame:
    """Explode into one row per `service_pct`, with `safety_stock` from the sorted `errors_col`.

    If `served_among` names an array column, `n_served` counts its errors that the stock covers.
    """

    def build_service_level_struct(percent: Column) -> Column:
        stock = percentile_of_sorted(errors_col, percent)
        fields = [percent.alias("service_pct"), stock.alias("safety_stock")]
        if served_among:
            threshold = stock + tolerance if tolerance else stock
            covered_errors = bind_value(
                threshold,
                lambda max_error: F.filter(
                    served_among, lambda error: error <= max_error
                ),
            )
            fields.append(size(covered_errors).alias("n_served"))
        return struct(*fields)

    return df.select(
        "*", inline(transform(lit(list(percents)), build_service_level_struct))
    )
