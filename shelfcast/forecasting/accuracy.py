"""Accuracy metrics over forecast windows from any model or baseline.

WAPE is pooled: total absolute error divided by total actual units. Mean per-series WAPE is
included only to show that it favors a zero forecast when demand is intermittent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline_outer,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from shelfcast.domain import SERIES_KEYS, WINDOW_DAYS
from shelfcast.forecasting.windows import (
    blocks,
    explode_forecast_actual_pairs,
    map_origins,
)
from shelfcast.functions.arrays import aggregate_before_days, value_on_day
from shelfcast.functions.numbers import ratio, square
from shelfcast.operators.calendar import is_snap
from shelfcast.operators.prices import price_on
from shelfcast.operators.spikes import is_spike
from shelfcast.operators.stockouts import RULE_FLAGS

SCORE_KEYS = ("model", "first_day")


def naive_scale() -> Column:
    """Return the mean squared change between open days since the first sale, per origin."""

    def make_state(previous: Column, n_changes: Column, sum_squares: Column) -> Column:
        return struct(
            previous.alias("previous"),
            n_changes.alias("n"),
            sum_squares.alias("squares"),
        )

    def update_state(acc: Column, units: Column) -> Column:
        change = units - acc["previous"]
        next_state = make_state(units, acc["n"] + 1, acc["squares"] + square(change))
        first_sale_state = make_state(units, acc["n"], acc["squares"])
        return (
            when(change.isNotNull(), next_state)
            .when(units > 0, first_sale_state)
            .otherwise(acc)
        )

    initial_state = make_state(lit(None).cast("long"), lit(0), lit(0.0))
    states = aggregate_before_days("open_units", "origins", initial_state, update_state)
    return transform(states, lambda state: ratio(state["squares"], state["n"]))


def recent_revenue() -> Column:
    """Return the revenue from open days in the 28 days before each origin."""

    def add_daily_revenue(acc: Column, day: Column) -> Column:
        daily_revenue = value_on_day("open_units", day) * price_on(day).cast("double")
        return acc + coalesce(daily_revenue, lit(0.0))

    def sum_revenue(first_day: Column) -> Column:
        return aggregate(
            sequence(first_day - WINDOW_DAYS, first_day - 1),
            lit(0.0),
            add_daily_revenue,
        )

    return map_origins(sum_revenue)


def wrmsse_features() -> dict[str, Column]:
    """Return the window features required by `wrmsse`."""
    return {"scale": naive_scale(), "weight": recent_revenue()}


def aggregate_series_errors(windows_df: DataFrame, *keep: str) -> DataFrame:
    """Aggregate daily errors, forecasts and actuals per model, window and series."""
    error = col("forecast") - col("actual")
    return (
        explode_forecast_actual_pairs(windows_df)
        .groupBy(*SERIES_KEYS, *SCORE_KEYS, *keep)
        .agg(
            F.sum(F.abs(error)).alias("abs_error"),
            avg(square(error)).alias("mean_squared_error"),
            F.sum("forecast").alias("forecast_units"),
            F.sum("actual").alias("actual_units"),
        )
    )


def weighted_rmsse() -> Column:
    """Return an aggregate expression for the revenue-weighted root mean squared scaled error.

    Apply it to the output of `aggregate_series_errors`.
    """
    rmsse = sqrt(ratio("mean_squared_error", "scale"))
    return ratio(
        F.sum(col("weight") * rmsse), F.sum(when(col("scale") > 0, col("weight")))
    )


def wrmsse(windows_df: DataFrame) -> DataFrame:
    """Compute WRMSSE per model and window, excluding series with a zero or null `scale`."""
    return (
        aggregate_series_errors(windows_df, "scale", "weight")
        .groupBy(*SCORE_KEYS)
        .agg(
            count_if(col("scale") > 0).alias("n_series"),
            weighted_rmsse().alias("wrmsse"),
        )
    )


def compute_mean_series_wape(windows_df: DataFrame) -> DataFrame:
    """Compute mean per-series WAPE for each model and window.

    Also counts the series whose WAPE is undefined or worse than that of a zero forecast.
    """
    wape = ratio("abs_error", "actual_units")
    return (
        aggregate_series_errors(windows_df)
        .groupBy(*SCORE_KEYS)
        .agg(
            count("*").alias("n_series"),
            count_if(wape.isNull()).alias("n_undefined"),
            avg(wape).alias("mean_wape"),
            expr(
                "count_if(actual_units > 0 and abs_error > actual_units) as n_worse_than_zero"
            ),
        )
    )


def compute_wape_by_level(windows_df: DataFrame) -> DataFrame:
    """Compute daily WAPE at series, department, store and total level. Requires `dept_id`."""
    day_keys = [*SCORE_KEYS, "d_num"]
    error = col("forecast") - col("actual")
    daily_errors_df = (
        explode_forecast_actual_pairs(windows_df)
        .groupingSets(
            [[*day_keys, "dept_id"], [*day_keys, "store_id"], day_keys],
            *day_keys,
            "dept_id",
            "store_id",
        )
        .agg(
            F.abs(F.sum(error)).alias("net_error"),
            F.sum(F.abs(error)).alias("series_error"),
            F.sum("actual").alias("actual"),
        )
    )
    is_total = "dept_id is null and store_id is null"
    level_exprs = {
        "series": f"sum(series_error) filter (where {is_total})",
        "department": "sum(net_error) filter (where dept_id is not null)",
        "store": "sum(net_error) filter (where store_id is not null)",
        "total": f"sum(net_error) filter (where {is_total})",
    }
    wide_df = daily_errors_df.groupBy(*SCORE_KEYS).agg(
        expr(f"sum(actual) filter (where {is_total}) as actual_units"),
        *(expr(sql).alias(level) for level, sql in level_exprs.items()),
    )
    return wide_df.unpivot(
        [*SCORE_KEYS, "actual_units"], list(level_exprs), "level", "abs_error"
    ).select(*SCORE_KEYS, "level", "abs_error", "actual_units", _wape())


def compute_lead_time_wape(
    windows_df: DataFrame, lead_times: Sequence[int]
) -> DataFrame:
    """Compute WAPE of total demand over each lead time, the error that safety stock must cover."""
    return (
        blocks(windows_df, lead_times)
        .groupBy(*SCORE_KEYS, "lead_days")
        .agg(
            count("*").alias("n_blocks"),
            F.sum(F.abs("error")).alias("abs_error"),
            F.sum("actual").alias("actual_units"),
        )
        .select("*", _wape())
    )


def bias(windows_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute relative bias per model, window and `group_cols`. Positive means over-forecasting."""
    total_forecast = F.sum("forecast")
    total_actual = F.sum("actual")
    return (
        explode_forecast_actual_pairs(windows_df)
        .groupBy(*SCORE_KEYS, *group_cols)
        .agg(
            count("*").alias("n_pairs"),
            total_forecast.alias("forecast_units"),
            total_actual.alias("actual_units"),
            ratio(total_forecast - total_actual, total_actual).alias("bias"),
        )
    )


def skill(windows_df: DataFrame, baselines: Sequence[str]) -> DataFrame:
    """Compute each model's skill score: its relative reduction in absolute error per baseline.

    Baselines are evaluated on the model's forecast-actual pairs. `windows_df` must contain a
    feature column named after each baseline.
    """

    def sum_abs_error(forecast_col: str) -> Column:
        return F.sum(F.abs(col(forecast_col) - col("actual"))).cast("double")

    errors_df = (
        explode_forecast_actual_pairs(windows_df, *baselines)
        .groupBy(*SCORE_KEYS)
        .agg(
            count("*").alias("n_pairs"),
            sum_abs_error("forecast").alias("model_error"),
            *(sum_abs_error(baseline).alias(baseline) for baseline in baselines),
        )
    )
    id_cols = [*SCORE_KEYS, "n_pairs", "model_error"]
    return errors_df.unpivot(
        id_cols, list(baselines), "baseline", "baseline_error"
    ).select(
        *SCORE_KEYS,
        "baseline",
        "n_pairs",
        "model_error",
        "baseline_error",
        (1 - ratio("model_error", "baseline_error")).alias("skill"),
    )


def compute_censoring_effects(windows_df: DataFrame) -> DataFrame:
    """Compute WAPE and bias with each rule's stockout days included, excluded or imputed.

    Sales understate demand during a stockout, so an unbiased forecast appears too high on those
    days. Requires the `stockouts` feature.
    """
    forecast = col("forecast").cast("double")
    units_sold = col("actual").cast("double")

    def build_score_structs(rule: str) -> list[Column]:
        is_flagged = coalesce(col("stockouts")[RULE_FLAGS[rule]], lit(False))
        treatments = {
            "included": units_sold,
            "excluded": when(~is_flagged, units_sold),
            "imputed": when(is_flagged, col("stockouts.local_rate")).otherwise(
                units_sold
            ),
        }
        return [
            struct(
                lit(rule).alias("rule"),
                lit(treatment).alias("treatment"),
                count(actual).alias("n_pairs"),
                ratio(F.sum(F.abs(forecast - actual)), F.sum(actual)).alias("wape"),
                ratio(F.sum(forecast - actual), F.sum(actual)).alias("bias"),
            )
            for treatment, actual in treatments.items()
        ]

    scores = array(
        *(score for rule in RULE_FLAGS for score in build_score_structs(rule))
    )
    scores_df = (
        explode_forecast_actual_pairs(windows_df, "stockouts")
        .groupBy("model")
        .agg(scores.alias("lines"))
    )
    return scores_df.select("model", inline_outer("lines"))


def compute_errors_by_day_type(
    windows_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Break down each model's error by day type: spike, event, SNAP or ordinary.

    `windows_df` must contain `state_id` and `median_nonzero`.
    """
    day_type = (
        when(is_spike(col("actual"), col("median_nonzero")), "spike")
        .when(col("is_event_day"), "event")
        .when(is_snap(), "snap")
        .otherwise("ordinary")
    )
    error = col("forecast") - col("actual")
    errors_df = (
        explode_forecast_actual_pairs(windows_df)
        .join(broadcast(calendar_df), "d_num")
        .groupBy("model", day_type.alias("day_type"))
        .agg(
            count("*").alias("n_pairs"),
            F.sum(F.abs(error)).alias("abs_error"),
            F.sum(square(error)).alias("squared_error"),
        )
    )
    model_window_spec = Window.partitionBy("model")
    return errors_df.withColumns(
        {
            "abs_share": ratio("abs_error", F.sum("abs_error").over(model_window_spec)),
            "squared_share": ratio(
                "squared_error", F.sum("squared_error").over(model_window_spec)
            ),
        }
    ).drop("squared_error")


def compute_lead_time_skill(
    windows_df: DataFrame, group_cols: Sequence[str], lead_days: int
) -> DataFrame:
    """Compute model and baseline lead-time WAPE, and the skill score, per `group_cols`.

    The `baseline` feature must be a forecast that is constant over the window.
    """
    # Decimal sums don't depend on row order, so identical models tie exactly.
    baseline_error = expr(
        f"cast(abs(actual - {lead_days} * baseline[0]) as decimal(28, 10))"
    )
    total_actual = F.sum("actual")
    return (
        blocks(windows_df, [lead_days])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_blocks"),
            ratio(F.sum(F.abs("error")), total_actual).alias("model_wape"),
            ratio(F.sum(baseline_error), total_actual).alias("baseline_wape"),
        )
        .withColumn("skill", 1 - ratio("model_wape", "baseline_wape"))
    )


def recommend_models(
    windows_df: DataFrame, segment_col: str, lead_days: int = 7
) -> DataFrame:
    """Score each model per segment with `compute_lead_time_skill`.

    The top-ranked model in each segment is recommended if it beats the baseline.
    """
    scores_df = compute_lead_time_skill(windows_df, [segment_col, "model"], lead_days)
    rank = row_number().over(
        Window.partitionBy(segment_col).orderBy(desc("skill"), "model")
    )
    is_recommended = coalesce((rank == 1) & (col("skill") > 0), lit(False))
    return scores_df.withColumn("is_recommended", is_recommended)


def _wape() -> Column:
    return ratio("abs_error", "actual_units").alias("wape")
