"""Backtests that score multiple methods on the same windows and report the metrics in one table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from shelfcast.domain import SERIES_KEYS
from shelfcast.forecasting import accuracy
from shelfcast.forecasting.accuracy import SCORE_KEYS
from shelfcast.forecasting.baselines import BASELINE_METHODS, build_baseline_windows
from shelfcast.forecasting.windows import blocks
from shelfcast.functions.numbers import ratio
from shelfcast.session import materialize
from shelfcast.sources.tables import create_local_df

METRICS = (
    "wape_series_mean",
    "wape_sku_day",
    "wape_sku_7d",
    "wape_class_a_7d",
    "wape_dept_day",
    "wape_total_day",
    "wrmsse",
    "bias",
)


def score_baselines(series_df: DataFrame, first_days: Sequence[int]) -> DataFrame:
    """Compute each baseline's metrics, averaged across windows. Requires `abc_class`."""
    windows_df = materialize(
        build_baseline_windows(
            series_df,
            list(BASELINE_METHODS),
            first_days,
            "dept_id",
            "abc_class",
            **accuracy.wrmsse_features(),
        )
    )
    weekly_wape_df = (
        blocks(windows_df, [7])
        .groupBy(*SCORE_KEYS)
        .agg(
            _block_wape(lit(True)).alias("wape_sku_7d"),
            _block_wape(col("abc_class") == "A").alias("wape_class_a_7d"),
        )
    )
    level_wape_df = accuracy.compute_wape_by_level(windows_df).selectExpr(
        *SCORE_KEYS,
        "if(level = 'department', wape, null) as wape_dept_day",
        "if(level = 'total', wape, null) as wape_total_day",
    )
    # Seed one row per method so that methods with nothing to score still appear in the output.
    scores_df = create_local_df(
        series_df.sparkSession,
        [(method,) for method in BASELINE_METHODS],
        "model string",
    )
    for metrics_df in (
        _compute_daily_scores(windows_df),
        weekly_wape_df,
        level_wape_df,
    ):
        scores_df = scores_df.unionByName(metrics_df, allowMissingColumns=True)
    grouped_scores = scores_df.groupBy(col("model").alias("method"))
    return grouped_scores.agg(*(avg(metric).alias(metric) for metric in METRICS))


def score_against_baselines(
    model_windows_df: DataFrame,
    series_df: DataFrame,
    first_day: int,
    baselines: Sequence[str],
) -> DataFrame:
    """Compare a model with the baselines on WRMSSE, WAPE and bias for a single window.

    `model_skill` is the model's relative reduction in daily absolute error versus that row's method.
    """
    windows_df = _union_with_baselines(
        model_windows_df, series_df, [first_day], baselines
    )
    weekly_wape_df = accuracy.compute_lead_time_wape(windows_df, [7]).selectExpr(
        *SCORE_KEYS, "wape as wape_sku_7d"
    )
    scores_df = materialize(
        _compute_daily_scores(windows_df).join(weekly_wape_df, list(SCORE_KEYS), "left")
    )
    model_wape = (
        scores_df.filter(~col("model").isin(*baselines)).select("wape_sku_day").scalar()
    )
    return scores_df.select(
        col("model").alias("method"),
        "wrmsse",
        "wape_sku_day",
        "wape_sku_7d",
        "bias",
        (1 - ratio(model_wape, "wape_sku_day")).alias("model_skill"),
    )


def recommend_by_class(
    model_windows_df: DataFrame,
    series_df: DataFrame,
    first_days: Sequence[int],
    baselines: Sequence[str],
) -> DataFrame:
    """Compare a model with the best baseline per `abc_class`, averaging scores across windows.

    The model is recommended only if it has both a lower 7-day WAPE and a lower WRMSSE than every
    baseline. Otherwise the baseline with the lowest WAPE is recommended, with ties broken by name.
    """
    windows_df = materialize(
        _union_with_baselines(
            model_windows_df, series_df, first_days, baselines, "abc_class"
        )
    )
    grouped_weeks = blocks(windows_df, [7]).groupBy(*SCORE_KEYS, "abc_class")
    scores_df = (
        _compute_daily_scores(windows_df, "abc_class")
        .unionByName(
            grouped_weeks.agg(_block_wape(lit(True)).alias("wape")),
            allowMissingColumns=True,
        )
        .groupBy("abc_class", "model")
        .agg(*(avg(metric).alias(metric) for metric in ("wape", "wrmsse", "bias")))
    )
    is_baseline = col("model").isin(*baselines)
    sort_key = struct(F.round("wape", 9), "model", "wape")
    class_scores_df = scores_df.groupBy("abc_class").agg(
        F.min(when(is_baseline & col("wape").isNotNull(), sort_key)).alias("best"),
        F.min(when(is_baseline, col("wrmsse"))).alias("baseline_wrmsse"),
        F.max(when(~is_baseline, struct("model", "wape", "wrmsse", "bias"))).alias(
            "own"
        ),
    )
    series_counts_df = series_df.groupBy("abc_class").agg(count("*").alias("n_series"))
    beats_baselines = "own.wape < best.wape and own.wrmsse < baseline_wrmsse"
    return series_counts_df.join(class_scores_df, "abc_class", "left").selectExpr(
        "abc_class",
        "n_series",
        "best.model as best_baseline",
        "best.wape as baseline_wape",
        "baseline_wrmsse",
        *(f"own.{metric} as model_{metric}" for metric in ("wape", "wrmsse", "bias")),
        "1 - try_divide(own.wape, best.wape) as skill",
        f"if({beats_baselines}, own.model, best.model) as recommended",
    )


def _union_with_baselines(
    model_windows_df: DataFrame,
    series_df: DataFrame,
    first_days: Sequence[int],
    baselines: Sequence[str],
    *keep: str,
) -> DataFrame:
    """Union the model and baseline windows, using the same actuals, scales and weights for both."""
    baselines_df = materialize(
        build_baseline_windows(
            series_df, baselines, first_days, *keep, **accuracy.wrmsse_features()
        )
    )
    actuals_df = baselines_df.filter(col("model") == baselines[0]).drop(
        "model", "forecast"
    )
    model_df = model_windows_df.select(*SERIES_KEYS, *SCORE_KEYS, "forecast").join(
        actuals_df, [*SERIES_KEYS, "first_day"]
    )
    return baselines_df.unionByName(model_df)


def _compute_daily_scores(windows_df: DataFrame, *group_cols: str) -> DataFrame:
    total_actual = F.sum("actual_units")
    return (
        accuracy.aggregate_series_errors(windows_df, "scale", "weight", *group_cols)
        .groupBy(*SCORE_KEYS, *group_cols)
        .agg(
            avg(ratio("abs_error", "actual_units")).alias("wape_series_mean"),
            ratio(F.sum("abs_error"), total_actual).alias("wape_sku_day"),
            accuracy.weighted_rmsse().alias("wrmsse"),
            ratio(F.sum("forecast_units") - total_actual, total_actual).alias("bias"),
        )
    )


def _block_wape(condition: Column) -> Column:
    return ratio(
        F.sum(when(condition, F.abs("error"))), F.sum(when(condition, col("actual")))
    )
