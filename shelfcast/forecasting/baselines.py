"""Baseline forecasts used to benchmark models.

Each baseline is a window feature: an array of 28 daily forecasts per origin, computed only from
open days before that origin.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    flatten,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from shelfcast.domain import SERIES_KEYS, WINDOW_DAYS, YEAR_DAYS
from shelfcast.forecasting.windows import (
    split_into_windows,
    map_origins,
    slice_window,
    add_origins,
)
from shelfcast.functions.arrays import aggregate_before_days, mean, span, total
from shelfcast.functions.numbers import ratio

SMOOTHING_ALPHA = 0.1


def zero() -> Column:
    """Forecast 0 for every day. Useful for exposing metrics that reward holding no stock."""
    return map_origins(lambda _: _constant_forecast(lit(0.0)))


def moving_mean(days: int) -> Column:
    """Forecast the mean units per open day over the last `days` calendar days."""
    return map_origins(
        lambda first_day: _constant_forecast(
            mean(span("open_units", first_day - days, days))
        )
    )


def seasonal_naive() -> Column:
    """Forecast by repeating the last week's sales across the window."""
    n_weeks = WINDOW_DAYS // 7
    return map_origins(
        lambda first_day: flatten(
            array_repeat(_slice_history(first_day - 7, 7), n_weeks)
        )
    )


def year_ago() -> Column:
    """Forecast each day using sales from the same weekday one year earlier."""
    return map_origins(
        lambda first_day: _slice_history(first_day - YEAR_DAYS, WINDOW_DAYS)
    )


def yearly_growth() -> Column:
    """Return the year-over-year units ratio per origin, or 1 if the earlier year had no sales."""

    def compute_growth(first_day: Column) -> Column:
        last_year_units, prior_year_units = (
            total(span("open_units", first_day - years_back * YEAR_DAYS, YEAR_DAYS))
            for years_back in (1, 2)
        )
        return coalesce(ratio(last_year_units, prior_year_units), lit(1.0))

    return map_origins(compute_growth)


def croston_sba(smoothing: float = SMOOTHING_ALPHA) -> Column:
    """Forecast intermittent demand using Croston's method with the Syntetos-Boylan correction.

    Demand size and the interval between sales (in open days) are smoothed separately, both
    initialized from the first sale. The correction offsets the upward bias of their ratio.
    """

    def make_state(size: Column, interval: Column, days_since_sale: Column) -> Column:
        return struct(
            size.alias("size"),
            interval.alias("interval"),
            days_since_sale.alias("waited"),
        )

    def smooth(estimate: Column, observed: Column) -> Column:
        return coalesce((1 - smoothing) * estimate + smoothing * observed, observed)

    def update_state(acc: Column, units: Column) -> Column:
        size = acc["size"]
        interval = acc["interval"]
        days_since_sale = acc["waited"] + 1
        return (
            when(units == 0, make_state(size, interval, days_since_sale))
            .when(
                units > 0,
                make_state(
                    smooth(size, units), smooth(interval, days_since_sale), lit(0)
                ),
            )
            .otherwise(acc)
        )

    null_double = lit(None).cast("double")
    states = aggregate_before_days(
        "open_units",
        "origins",
        make_state(null_double, null_double, lit(0)),
        update_state,
    )
    return transform(
        states,
        lambda s: _constant_forecast((1 - smoothing / 2) * s["size"] / s["interval"]),
    )


BASELINE_METHODS = {
    "zero": zero,
    "mean28": partial(moving_mean, 28),
    "mean30": partial(moving_mean, 30),
    "seasonal_naive": seasonal_naive,
    "year_ago": year_ago,
    "croston_sba": croston_sba,
}

# Excludes zero, which is only a reference point, and mean30, which is nearly identical to mean28.
COMPARISON_BASELINES = ("mean28", "seasonal_naive", "year_ago", "croston_sba")


def build_baseline_windows(
    series: DataFrame,
    methods: Sequence[str],
    first_days: Sequence[int],
    *keep: str,
    **features: Column,
) -> DataFrame:
    """Return `forecast` and `actual` per method, series and window, with the method in `model`."""
    forecasts = {method: BASELINE_METHODS[method]() for method in methods}
    windows_df = split_into_windows(
        add_origins(series, first_days),
        *keep,
        actual=slice_window(),
        **features,
        **forecasts,
    )
    id_cols = [column for column in windows_df.columns if column not in methods]
    return windows_df.unpivot(id_cols, list(methods), "model", "forecast")


def build_daily_forecasts(
    series: DataFrame, first_days: Sequence[int], *methods: str
) -> DataFrame:
    """Return the given methods' forecasts with one row per method, window, series and day."""
    forecasts = {method: BASELINE_METHODS[method]() for method in methods}
    windows_df = split_into_windows(add_origins(series, first_days), **forecasts)
    unpivoted_df = windows_df.unpivot(
        ["first_day", *SERIES_KEYS], list(methods), "method", "forecast"
    )
    return explode_forecast_days(unpivoted_df, "method", "first_day", *SERIES_KEYS)


def forecast_year_ago_with_growth(
    series: DataFrame, first_days: Sequence[int]
) -> DataFrame:
    """Forecast daily sales as year-ago sales scaled by the series' year-over-year `growth`."""
    windows_df = split_into_windows(
        add_origins(series, first_days), growth=yearly_growth(), forecast=year_ago()
    )
    return explode_forecast_days(
        windows_df, "first_day", *SERIES_KEYS, "growth"
    ).selectExpr(
        "first_day", *SERIES_KEYS, "d_num", "growth", "growth * forecast as forecast"
    )


def explode_forecast_days(windows_df: DataFrame, *keep: str) -> DataFrame:
    """Explode windows into one row per day with the `keep` columns, `d_num` and `forecast`."""
    daily_df = windows_df.select("*", posexplode("forecast").alias("step", "value"))
    return daily_df.selectExpr(*keep, "first_day + step as d_num", "value as forecast")


def _constant_forecast(level: Column) -> Column:
    return array_repeat(coalesce(level, lit(0.0)), WINDOW_DAYS)


def _slice_history(first_day: Column, length: int) -> Column:
    units = span("open_units", first_day, length)
    return transform(units, lambda value: coalesce(value.cast("double"), lit(0.0)))
