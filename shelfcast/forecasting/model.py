"""Global demand model shared by all series: forecast = series level x day factor.

The level is a weighted blend of the series' trailing means, with weights fitted by ridge
regression on all past windows of all series. The day factor is a Poisson regression on weekday,
SNAP, event and price. Spark aggregates the history into per-window sufficient statistics, whose
size is bounded by the calendar regardless of the number of series. Each fit needs only the
statistics before its origin, so one pass over the data supports refitting at every rolling origin.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
)

from shelfcast.domain import CATEGORIES, STATES, WINDOW_DAYS
from shelfcast.forecasting.features import (
    LEVEL_FEATURES,
    PRICE_MOVES,
    REGIMES,
    build_feature_windows,
)
from shelfcast.functions.binding import evaluate_once
from shelfcast.operators.calendar import is_snap
from shelfcast.session import run_concurrently, materialize
from shelfcast.sources.tables import create_local_df

MODEL_NAME = "demand_model"

# Prior weights that the fit shrinks towards when data is scarce, and the regularization strength.
PRIOR_BLEND_WEIGHTS = {
    "last_window": 0.3,
    "last_2_windows": 0.3,
    "last_4_windows": 0.2,
    "last_year": 0.2,
}
RIDGE_PENALTY = 500.0

# Each day factor is shrunk towards 1 by a prior equivalent to this many units sold.
FACTOR_PRIOR_UNITS = 200.0
FACTOR_FIT_ITERATIONS = 8


@dataclass(frozen=True)
class DemandModel:
    """Fitted parameters per origin, stored in two small tables bounded by the calendar size."""

    blends: DataFrame
    factors: DataFrame

    def predict(self, windows_df: DataFrame) -> DataFrame:
        """Return the feature windows that start at a fitted origin, with `model` and `forecast`."""
        blend_sql = (
            "aggregate(zip_with(levels, weights, (x, w) -> x * w), 0D, (a, b) -> a + b)"
        )
        daily_forecast_sql = "(factor, move) -> level * factor * price_factors[move]"
        return (
            windows_df.join(broadcast(self.blends), ["first_day", "regime"])
            .join(broadcast(self.factors), ["first_day", "state_id", "cat_id"])
            .withColumn("level", evaluate_once(expr(f"greatest({blend_sql}, 0D)")))
            .withColumn(
                "forecast",
                evaluate_once(
                    expr(f"zip_with(day_factors, price_moves, {daily_forecast_sql})")
                ),
            )
            .select(*windows_df.columns, lit(MODEL_NAME).alias("model"), "forecast")
        )


def forecast_windows(
    series_df: DataFrame, calendar_df: DataFrame, origins: Sequence[int], *keep: str
) -> DataFrame:
    """Refit the model at each origin and forecast that window for every open series."""
    if len({origin % WINDOW_DAYS for origin in origins}) != 1:
        raise ValueError(f"Origins must lie whole windows of {WINDOW_DAYS} days apart.")
    windows_df = materialize(build_feature_windows(series_df, max(origins), *keep))
    return fit(windows_df, calendar_df, origins).predict(windows_df)


def fit(
    windows_df: DataFrame, calendar_df: DataFrame, origins: Sequence[int]
) -> DemandModel:
    """Fit parameters for each origin on the `build_feature_windows` rows that end before it."""
    spark = windows_df.sparkSession
    training_df = windows_df.where(
        (col("first_day") < max(origins)) & (col("days") > 0)
    )
    moments_pdf, daily_totals_pdf, effects_pdf = run_concurrently(
        spark,
        lambda df: df.toArrow().to_pandas(),
        [
            _compute_level_moments(training_df),
            _aggregate_daily_cells(training_df),
            _build_calendar_effects(calendar_df),
        ],
    )
    effects_pdf = effects_pdf.set_index(["state_id", "cat_id", "d_num"]).sort_index()
    effects_pdf = effects_pdf.apply(lambda values: pd.factorize(values)[0])
    daily_totals_pdf = daily_totals_pdf.join(effects_pdf, on=effects_pdf.index.names)

    blend_rows, factor_rows = [], []
    for origin in origins:
        past_moments_pdf = moments_pdf[moments_pdf["first_day"] < origin]
        for regime in REGIMES:
            blend_rows.append(
                (
                    origin,
                    regime,
                    _fit_blend_weights(
                        past_moments_pdf[past_moments_pdf["regime"] == regime]
                    ),
                )
            )
        for segment_row in _fit_factors(
            daily_totals_pdf[daily_totals_pdf["d_num"] < origin], effects_pdf, origin
        ):
            factor_rows.append((origin, *segment_row))
    return DemandModel(
        create_local_df(
            spark, blend_rows, "first_day int, regime string, weights array<double>"
        ),
        create_local_df(
            spark,
            factor_rows,
            "first_day int, state_id string, cat_id string, "
            "day_factors array<double>, price_factors array<double>",
        ),
    )


def _compute_level_moments(training_df: DataFrame) -> DataFrame:
    """Compute the rows of the weighted normal equations per window start and regime."""
    weighted_level_sql = "trust * precision * level"
    product_exprs = [
        f"sum({weighted_level_sql} * levels[{index}])"
        for index in range(len(LEVEL_FEATURES))
    ]
    return (
        training_df.select("*", posexplode("levels").alias("row", "level"))
        .groupBy("first_day", "regime", "row")
        .agg(
            expr(f"array({', '.join(product_exprs)}) as products"),
            expr(f"sum({weighted_level_sql} * units / days) as target"),
        )
    )


def _fit_blend_weights(moments_pdf: pd.DataFrame) -> list[float]:
    prior = np.array([PRIOR_BLEND_WEIGHTS.get(level, 0.0) for level in LEVEL_FEATURES])
    gram_matrix = RIDGE_PENALTY * np.eye(len(prior))
    rhs = RIDGE_PENALTY * prior
    for moment in moments_pdf.itertuples():
        gram_matrix[moment.row] += moment.products
        rhs[moment.row] += moment.target
    return np.linalg.lstsq(gram_matrix, rhs)[0].tolist()


def _aggregate_daily_cells(training_df: DataFrame) -> DataFrame:
    """Sum weighted actual and expected units per day, state, category and price move.

    The expected units, `flat`, assume each window's sales are spread evenly over its open days.
    """
    return (
        training_df.select("*", posexplode("actual").alias("step", "sold"))
        .where("sold is not null")
        .groupBy(
            "state_id",
            "cat_id",
            expr("first_day + step as d_num"),
            expr("price_moves[step] as price_move"),
        )
        .agg(
            expr("sum(trust * sold) as sold"), expr("sum(trust * units / days) as flat")
        )
    )


def _build_calendar_effects(calendar_df: DataFrame) -> DataFrame:
    """Build the categorical key of each calendar effect per day, state and category."""
    state_days_df = calendar_df.withColumn("state_id", explode(lit(list(STATES))))
    return state_days_df.withColumn("cat_id", explode(lit(list(CATEGORIES)))).select(
        "state_id",
        "cat_id",
        "d_num",
        concat_ws("/", "cat_id", "wday").alias("weekday"),
        concat_ws("/", "cat_id", "state_id", is_snap().cast("string")).alias("snap"),
        concat_ws("/", "cat_id", "event_name_1").alias("event"),
    )


def _fit_factors(
    daily_totals_pdf: pd.DataFrame, effects_pdf: pd.DataFrame, origin: int
) -> list[tuple]:
    """Fit day and price factors by iterative proportional fitting.

    Each effect is rescaled in turn so that the expected units match the units sold.
    """
    factors = {
        effect: np.ones(codes.max() + 1) for effect, codes in effects_pdf.items()
    }
    factors["price_move"] = np.ones(len(PRICE_MOVES))
    expected = daily_totals_pdf["flat"].to_numpy(dtype=float)
    for _ in range(FACTOR_FIT_ITERATIONS):
        for effect, effect_factors in factors.items():
            codes = daily_totals_pdf[effect].to_numpy(dtype=int)
            expected_without_effect = expected / effect_factors[codes]
            sold_by_code = np.bincount(
                codes, daily_totals_pdf["sold"], len(effect_factors)
            )
            expected_by_code = np.bincount(
                codes, expected_without_effect, len(effect_factors)
            )
            effect_factors[:] = (sold_by_code + FACTOR_PRIOR_UNITS) / (
                expected_by_code + FACTOR_PRIOR_UNITS
            )
            expected = expected_without_effect * effect_factors[codes]

    window_effects_pdf = effects_pdf.loc[
        pd.IndexSlice[:, :, origin : origin + WINDOW_DAYS - 1], :
    ]
    segment_rows = []
    for (state, category), segment_pdf in window_effects_pdf.groupby(
        level=["state_id", "cat_id"]
    ):
        day_factors = np.prod(
            [factors[effect][codes] for effect, codes in segment_pdf.items()], axis=0
        )
        segment_rows.append(
            (state, category, day_factors.tolist(), factors["price_move"].tolist())
        )
    return segment_rows
