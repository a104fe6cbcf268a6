"""Baseline, demand model and forecast accuracy queries over a folder of input tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.dataset import RetailData
from shelfcast.domain import HOLDOUT_START, HORIZON_START, SERIES_KEYS
from shelfcast.forecasting import accuracy, backtest, baselines, model, windows
from shelfcast.inventory.safety_stock import LEAD_DAYS
from shelfcast.inventory.segments import add_abc_class
from shelfcast.operators import stockouts
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKTEST_WINDOWS = windows.get_last_window_starts(3)


def baseline_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-zero forecasts, a baseline that exposes misleading metrics."""
    return _build_baseline_forecasts(spark, folder, "zero").drop("method")


def baseline_moving_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return 28-day and 30-day moving average forecasts for each series."""
    return _build_baseline_forecasts(spark, folder, "mean28", "mean30")


def baseline_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Return seasonal naive forecasts that repeat each series' last week."""
    return _build_baseline_forecasts(spark, folder, "seasonal_naive").drop("method")


def baseline_year_ago(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series using its sales on the same weekday a year earlier."""
    return _build_baseline_forecasts(spark, folder, "year_ago").drop("method")


def baseline_year_ago_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series using last year's sales scaled by its year-over-year growth."""
    return baselines.forecast_year_ago_with_growth(
        RetailData(spark, folder).series, BACKTEST_WINDOWS
    )


def baseline_croston_sba(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast intermittent demand using Croston's method with the SBA correction."""
    return _build_baseline_forecasts(spark, folder, "croston_sba").drop("method")


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest all six baselines on the last three windows and write all metrics to a table."""
    series = add_abc_class(RetailData(spark, folder).series)
    scores = backtest.score_baselines(series, BACKTEST_WINDOWS)
    return Warehouse.scratch(spark).write("baseline_scores", scores)


def rolling_origin_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return backtest windows with at least two years of history, and their train/test sizes."""
    data = RetailData(spark, folder)
    return windows.build_rolling_origins(data.series, data.days)


def horizon_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar, SNAP, price and year-ago sales features for each series' 28-day horizon."""
    data = RetailData(spark, folder)
    return windows.build_horizon_days(data.priced, data.days)


def wape_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Score submitted forecasts by pooled WAPE at series, department, store and total level."""
    return _cast_to_decimal(
        accuracy.compute_wape_by_level(
            _load_submitted_windows(spark, folder, "dept_id")
        ),
        "abs_error",
    )


def wape_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Score submitted forecasts by pooled WAPE of lead-time demand over 3, 7 and 14 days."""
    return _cast_to_decimal(
        accuracy.compute_lead_time_wape(
            _load_submitted_windows(spark, folder), LEAD_DAYS
        ),
        "abs_error",
    )


def wape_per_series_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Score submitted forecasts by mean per-series WAPE and report cases where it is misleading."""
    return accuracy.compute_mean_series_wape(_load_submitted_windows(spark, folder))


def forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias of submitted forecasts per window and category."""
    return _cast_to_decimal(
        accuracy.bias(_load_submitted_windows(spark, folder, "cat_id"), "cat_id"),
        "forecast_units",
    )


def skill_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each submitted model's skill against the 28-day mean and seasonal naive baselines."""
    baseline_features = {
        method: baselines.BASELINE_METHODS[method]()
        for method in ("mean28", "seasonal_naive")
    }
    return accuracy.skill(
        _load_submitted_windows(spark, folder, **baseline_features),
        list(baseline_features),
    )


def wrmsse_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Score submitted forecasts by revenue-weighted root mean squared scaled error."""
    data = RetailData(spark, folder)
    features = accuracy.wrmsse_features()
    return accuracy.wrmsse(
        windows.build_submitted_windows(data.submissions, data.series, **features)
    )


def censoring_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scores with suspected stock-out days included, excluded and imputed."""
    data = RetailData(spark, folder)
    series = stockouts.with_stockouts(
        data.series, stockouts.get_stockout_days(data.series)
    )
    stockout_feature = windows.slice_window("stockouts")
    return accuracy.compute_censoring_effects(
        windows.build_submitted_windows(
            data.submissions, series, stockouts=stockout_feature
        )
    )


def best_method_by_abc_class(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best model per ABC class on weekly demand, if any outperforms the 28-day mean."""
    data = RetailData(spark, folder)
    submitted_windows = windows.build_submitted_windows(
        data.submissions,
        add_abc_class(data.series),
        "abc_class",
        baseline=baselines.moving_mean(28),
    )
    return accuracy.recommend_models(submitted_windows, "abc_class")


def demand_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demand model's holdout forecasts and log its scores against the baselines."""
    forecasts, scores = _evaluate_holdout(spark, folder)
    for score in scores.collect():
        log.info("Holdout scores: %s", score.asDict())
    return baselines.explode_forecast_days(forecasts, *SERIES_KEYS)


def demand_model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout WRMSSE, WAPE, bias and skill for the demand model and four baselines."""
    return _evaluate_holdout(spark, folder)[1]


def demand_model_by_abc_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the demand model with four baselines per ABC class; recommend it if it beats all."""
    data = RetailData(spark, folder)
    series = add_abc_class(data.series)
    forecasts = model.forecast_windows(series, data.days, BACKTEST_WINDOWS)
    return backtest.recommend_by_class(
        forecasts, series, BACKTEST_WINDOWS, baselines.COMPARISON_BASELINES
    )


def demand_model_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the 28-day horizon with the demand model and write the result to a table."""
    data = RetailData(spark, folder)
    forecasts = model.forecast_windows(data.series, data.days, [HORIZON_START])
    return Warehouse.scratch(spark).write(
        "forecasts", baselines.explode_forecast_days(forecasts, *SERIES_KEYS)
    )


def _build_baseline_forecasts(
    spark: SparkSession, folder: str, *methods: str
) -> DataFrame:
    return baselines.build_daily_forecasts(
        RetailData(spark, folder).series, BACKTEST_WINDOWS, *methods
    )


def _load_submitted_windows(
    spark: SparkSession, folder: str, *keep: str, **features: Column
) -> DataFrame:
    data = RetailData(spark, folder)
    return windows.build_submitted_windows(
        data.submissions, data.scored_series, *keep, **features
    )


def _evaluate_holdout(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    data = RetailData(spark, folder)
    series = materialize(data.series.drop("units"))
    forecasts = model.forecast_windows(series, data.days, [HOLDOUT_START])
    scores = backtest.score_against_baselines(
        forecasts, series, HOLDOUT_START, baselines.COMPARISON_BASELINES
    )
    return forecasts, scores


def _cast_to_decimal(scores: DataFrame, column: str) -> DataFrame:
    return scores.withColumn(column, col(column).cast("decimal(38,3)"))
