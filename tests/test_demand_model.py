"""Tests for the demand model: holdout accuracy, data leakage, and coverage of all open series."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import transform, when

from shelfcast import RetailData
from shelfcast.domain import (
    HOLDOUT_START,
    HORIZON_START,
    LAST_OBSERVED_DAY,
    SERIES_KEYS,
)
from shelfcast.forecasting import baselines, model, queries
from shelfcast.inventory.queries import demand_model_reorder_points, model_service_curve
from shelfcast.specs import load_statement
from tests import made_up
from tests.compare import query_rows, assert_tables_equal, run_sql

SERIES_KEY = list(SERIES_KEYS)


def forecasts(series, days, *origins):
    return baselines.explode_forecast_days(
        model.forecast_windows(series, days, origins), *SERIES_KEYS
    )


def wrmsse(scored: pd.DataFrame, forecast_col: str) -> float:
    squared_errors = scored.assign(
        error=(scored[forecast_col] - scored["units"]) ** 2
    ).dropna(subset="scale")
    series_means = squared_errors.groupby(SERIES_KEY)[
        ["error", "scale", "weight"]
    ].mean()
    return np.average(
        np.sqrt(series_means["error"] / series_means["scale"]),
        weights=series_means["weight"],
    )


def test_model_beats_baselines_on_holdout_and_scorecard_matches(spark, sample_folder):
    holdout_sql = """
        SELECT item_id, store_id, d_num, units, mean28, seasonal_naive, scale,
               b.weight::DOUBLE AS weight
        FROM baselines b JOIN open_rows USING (item_id, store_id, d_num)
        LEFT JOIN scales USING (first_day, item_id, store_id) WHERE first_day = 1914"""
    predictions = (
        queries.demand_model_holdout(spark, sample_folder).toArrow().to_pandas()
    )
    scored = pd.DataFrame(query_rows(sample_folder, holdout_sql)).merge(
        predictions, how="left"
    )
    bias = scored["forecast"].sum() / scored["units"].sum() - 1
    assert scored["forecast"].notna().all()
    assert (
        wrmsse(scored, "forecast")
        < wrmsse(scored, "mean28")
        < wrmsse(scored, "seasonal_naive")
    )
    assert abs(bias) < 0.1

    scores = queries.demand_model_scorecard(spark, sample_folder).collect()
    scorecard = {row.method: row for row in scores}
    model_error, baseline_error = (
        (scored[name] - scored["units"]).abs().sum() for name in ("forecast", "mean28")
    )
    assert scorecard[model.MODEL_NAME].wrmsse == pytest.approx(
        wrmsse(scored, "forecast")
    )
    assert scorecard[model.MODEL_NAME].bias == pytest.approx(bias)
    assert scorecard["mean28"].model_skill == pytest.approx(
        1 - model_error / baseline_error
    )


def test_horizon_forecast_tracks_recent_sales(spark, sample_folder):
    recent_sales_sql = """
        SELECT item_id, store_id, sum(if(d_num >= 1914, units, 0))::DOUBLE AS last_window,
               sum(if(d_num >= 1886, units, 0))::DOUBLE AS last_two FROM open_rows GROUP BY ALL"""
    predictions = (
        queries.demand_model_horizon(spark, sample_folder).toArrow().to_pandas()
    )
    totals = pd.DataFrame(query_rows(sample_folder, recent_sales_sql)).join(
        predictions.groupby(SERIES_KEY).sum(), on=SERIES_KEY
    )
    assert totals["forecast"].sum() == pytest.approx(
        totals["last_window"].sum(), rel=0.15
    )
    assert totals["forecast"].corr(totals["last_two"]) > 0.9


@pytest.mark.parametrize("folder", ["odd_folder", "empty_folder"])
def test_forecasts_full_window_for_every_open_series(request, spark, folder):
    data = RetailData(spark, request.getfixturevalue(folder))
    expected_keys_sql = """
        SELECT item_id, store_id, origin + unnest(range(28)) AS d_num
        FROM (SELECT DISTINCT item_id, store_id, origin
              FROM (SELECT *, unnest([1914, 1942]) AS origin FROM open_rows)
              WHERE d_num < origin)"""
    rows = forecasts(data.series, data.days, HOLDOUT_START, HORIZON_START).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        tuple(row.values()) for row in query_rows(data.folder, expected_keys_sql)
    )
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)


def test_future_units_do_not_leak_even_with_later_refits(spark, odd_folder):
    data = RetailData(spark, odd_folder)
    origin = HOLDOUT_START - 28
    perturbed_units = transform(
        "open_units", lambda n, i: when(i + 1 < origin, n).otherwise(n + 50)
    )
    series = data.series.withColumn("open_units", perturbed_units)
    perturbed_forecasts = forecasts(series, data.days, origin, HORIZON_START).where(
        f"d_num < {HOLDOUT_START}"
    )
    assert_tables_equal(perturbed_forecasts, forecasts(data.series, data.days, origin))


@pytest.mark.parametrize(
    "typo", [10, 4_006_381_333_931], ids=["clean", "barcode as units"]
)
def test_model_learns_weekly_seasonality(spark, tmp_path, typo):
    weekly_pattern = [30, 20, 10, 10, 10, 10, 15]
    units = (weekly_pattern * 278)[:LAST_OBSERVED_DAY]
    # The barcode is synthetic.
    other_store_sales = made_up.make_sales_history(
        [*units[:1004], typo, *units[1005:]], store="CA_2"
    )
    folder = made_up.write_folder(
        tmp_path,
        sales_raw=made_up.make_sales_history(units) + other_store_sales,
        sell_prices=made_up.prices(range(282))
        + made_up.prices(range(282), store="CA_2"),
    )
    rows = queries.demand_model_horizon(spark, folder).collect()
    assert len(rows) == 2 * 28
    for row in rows:
        assert row.forecast == pytest.approx(
            weekly_pattern[(row.d_num - 1) % 7], rel=0.05
        )


def test_baseline_service_curves_by_class_sum_to_overall_curves(spark, odd_folder):
    group_keys = ["method", "lead_days", "service_pct"]
    measure_cols = ["n_series", "stock_units", "stock_value"]
    class_curves = model_service_curve(spark, odd_folder).toArrow().to_pandas()
    overall_curves = run_sql(odd_folder, load_statement("service_curve")).to_pandas()
    pd.testing.assert_frame_equal(
        class_curves[class_curves["is_baseline"]]
        .groupby(group_keys)[measure_cols]
        .sum(),
        overall_curves[overall_curves["is_baseline"]]
        .groupby(group_keys)[measure_cols]
        .sum(),
    )
    by_method = class_curves.pivot(
        index=["abc_class", *group_keys[1:]], columns="method"
    )
    assert by_method["n_series", model.MODEL_NAME].equals(
        by_method["n_series", "mean28"]
    )
    stock_by_curve = by_method["stock_units", model.MODEL_NAME].groupby(
        ["abc_class", "lead_days"]
    )
    assert stock_by_curve.is_monotonic_increasing.all()


def test_reorder_points_add_plausible_safety_stock_to_horizon_forecast(
    spark, sample_folder
):
    reorder_points = (
        demand_model_reorder_points(spark, sample_folder).toArrow().to_pandas()
    )
    horizon = queries.demand_model_horizon(spark, sample_folder).toArrow().to_pandas()
    first_week_demand = (
        horizon[horizon["d_num"] < HORIZON_START + 7]
        .groupby(SERIES_KEY)["forecast"]
        .sum()
    )
    weekly_points = (
        reorder_points.query("lead_days == 7 and service_pct == 95")
        .set_index(SERIES_KEY)
        .sort_index()
    )
    assert len(reorder_points) == 9 * len(first_week_demand)
    assert np.allclose(
        weekly_points["reorder_point"] - weekly_points["safety_stock"],
        first_week_demand,
    )
    (mean28,) = query_rows(
        sample_folder,
        """SELECT sum(stock) AS stock FROM holdout_stocks
           WHERE is_baseline AND method = 'mean28' AND lead_days = 7 AND service_pct = 95""",
    )
    assert 0.5 < weekly_points["safety_stock"].sum() / mean28["stock"] < 1.4


def test_model_wape_is_close_to_best_baseline_per_abc_class(spark, sample_folder):
    rows = queries.demand_model_by_abc_class(spark, sample_folder).collect()
    class_counts = query_rows(
        sample_folder, "SELECT abc_class, count(*) FROM revenue_classes GROUP BY 1"
    )
    assert {row[:2] for row in rows} == {
        tuple(class_count.values()) for class_count in class_counts
    }
    assert all(0.7 < row.model_wape / row.baseline_wape < 1.25 for row in rows)


def test_planning_queries_return_no_rows_for_empty_tables(spark, empty_folder):
    assert demand_model_reorder_points(spark, empty_folder).collect() == []
    assert queries.demand_model_by_abc_class(spark, empty_folder).collect() == []
