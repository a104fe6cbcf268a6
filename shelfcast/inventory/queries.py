"""Segmentation, safety stock and service level queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.dataset import RetailData
from shelfcast.domain import HOLDOUT_START, HORIZON_START, SERIES_KEYS
from shelfcast.forecasting import model
from shelfcast.forecasting.baselines import (
    COMPARISON_BASELINES,
    build_baseline_windows,
    moving_mean,
)
from shelfcast.forecasting.windows import (
    first_open_day,
    get_last_window_starts,
    build_submitted_windows,
)
from shelfcast.inventory import replenishment, safety_stock, segments
from shelfcast.inventory.replenishment import ReplenishmentAssumptions
from shelfcast.inventory.safety_stock import add_price_on_day
from shelfcast.sources.warehouse import Warehouse

# Eleven backtest windows to estimate the error distribution, plus the holdout.
SERVICE_WINDOWS = get_last_window_starts(12)
PLANNING_WINDOWS = (*SERVICE_WINDOWS, HORIZON_START)
PLANNING_COLUMNS = ("dept_id", "demand_class", "price")


def abc_class(spark: SparkSession, folder: str) -> DataFrame:
    """Rank series by revenue and classify them as A, B or C by cumulative revenue share."""
    return segments.assign_abc_classes(
        segments.compute_series_revenue(RetailData(spark, folder).priced)
    )


def intermittency_class(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each series' demand as smooth, erratic, intermittent or lumpy."""
    classified = _get_series_with_sales(RetailData(spark, folder))
    return classified.select(
        *SERIES_KEYS, "n_days", "n_demands", "adi", "cv2", "demand_class"
    )


def safety_stock_rop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute safety stock and reorder point per series from each submitted model's past errors."""
    data = RetailData(spark, folder)
    series = add_price_on_day(data.scored_series, HORIZON_START)
    return safety_stock.compute_reorder_points(
        build_submitted_windows(data.submissions, series, "price")
    )


def safety_stock_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute safety stock from errors pooled by department and demand class.

    Pooling gives more stable estimates for slow-moving series.
    """
    data = RetailData(spark, folder)
    segment_cols = ("dept_id", "demand_class")
    windows = build_submitted_windows(
        data.submissions, _get_series_with_sales(data), *segment_cols
    )
    return safety_stock.pooled_stock(windows, *segment_cols)


def approx_error_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of weekly forecast errors per store and across all stores."""
    data = RetailData(spark, folder)
    windows = build_submitted_windows(data.submissions, data.scored_series)
    return safety_stock.compute_approx_store_safety_stock(windows)


def service_level_achieved(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often lead-time sales stayed within the reorder point in each window."""
    data = RetailData(spark, folder)
    return safety_stock.compute_rolling_service_level(
        build_submitted_windows(data.submissions, data.scored_series)
    )


def service_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute required stock and achieved service level per target, submitted model and baseline.

    Also writes the safety stock of each method and series to the scratch warehouse.
    """
    safety_stocks = _compute_all_safety_stocks(RetailData(spark, folder))
    return safety_stock.service_curve(safety_stocks, ["method", "is_baseline"])


def holding_cost_curve(
    spark: SparkSession, folder: str, rate: float = safety_stock.ANNUAL_HOLDING_RATE
) -> DataFrame:
    """Compute the annual holding cost of safety stock per method, lead time and service target."""
    return safety_stock.compute_holding_costs(
        _compute_all_safety_stocks(RetailData(spark, folder)), rate
    )


def model_service_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the service curves of the demand model and the baselines per ABC class.

    The model is refit before each window, so its errors are out of sample like the baselines'.
    """
    data = RetailData(spark, folder)
    series = add_price_on_day(segments.add_abc_class(data.series), HOLDOUT_START)
    extra_cols = ("abc_class", "price")
    baselines = build_baseline_windows(
        series, COMPARISON_BASELINES, SERVICE_WINDOWS, *extra_cols
    )
    model_windows = model.forecast_windows(
        series, data.days, SERVICE_WINDOWS, *extra_cols
    ).select(baselines.columns)
    safety_stocks = _materialize_safety_stocks(
        _union_with_baselines(model_windows, baselines), "abc_class"
    )
    return safety_stock.service_curve(
        safety_stocks, ["abc_class", "method", "is_baseline"]
    )


def demand_model_reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' reorder point from the demand model's forecast and backtest errors.

    The model is refit before each window. Slow-moving series use errors pooled by segment.
    """
    data = RetailData(spark, folder)
    series = add_price_on_day(segments.add_demand_class(data.series), HORIZON_START)
    windows = model.forecast_windows(
        series, data.days, PLANNING_WINDOWS, *PLANNING_COLUMNS
    )
    return replenishment.compute_pooled_reorder_points(windows).drop("model", "price")


def replenishment_plan(
    spark: SparkSession,
    folder: str,
    assumptions: ReplenishmentAssumptions = ReplenishmentAssumptions(),
) -> DataFrame:
    """Compute each series' reorder point and order quantity using its ABC class's best method."""
    data = RetailData(spark, folder)
    opened_series = segments.add_abc_class(data.series).filter(
        first_open_day().isNotNull()
    )
    series = add_price_on_day(segments.add_demand_class(opened_series), HORIZON_START)
    extra_cols = ("abc_class", *PLANNING_COLUMNS)
    features = {"baseline": moving_mean(28)}
    submitted = build_submitted_windows(
        data.submissions, series, *extra_cols, **features
    )
    baselines = build_baseline_windows(
        series, COMPARISON_BASELINES, PLANNING_WINDOWS, *extra_cols, **features
    )
    return replenishment.build_replenishment_plan(
        _union_with_baselines(submitted, baselines), assumptions
    )


def _get_series_with_sales(data: RetailData) -> DataFrame:
    return segments.add_demand_class(data.series).filter("n_demands > 0")


def _compute_all_safety_stocks(data: RetailData) -> DataFrame:
    series = add_price_on_day(data.series, HOLDOUT_START)
    submitted = build_submitted_windows(data.submissions, series, "price")
    baselines = build_baseline_windows(
        series, COMPARISON_BASELINES, SERVICE_WINDOWS, "price"
    )
    return _materialize_safety_stocks(_union_with_baselines(submitted, baselines))


def _union_with_baselines(models: DataFrame, baselines: DataFrame) -> DataFrame:
    model_cols = {
        "forecast": col("forecast").cast("array<double>"),
        "is_baseline": lit(False),
    }
    return models.withColumns(model_cols).unionByName(
        baselines.withColumn("is_baseline", lit(True))
    )


def _materialize_safety_stocks(windows: DataFrame, *segment_cols: str) -> DataFrame:
    safety_stocks = safety_stock.evaluate_holdout_safety_stock(
        windows, "is_baseline", *segment_cols
    )
    return Warehouse.scratch(windows.sparkSession).write(
        "safety_stock", safety_stocks.withColumnRenamed("model", "method")
    )
