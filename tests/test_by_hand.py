"""Tests of forecasts, metrics, inventory and data quality reports against hand-computed values."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pytest import approx

from shelfcast import RetailData
from shelfcast.catalog import discover_queries
from shelfcast.domain import HOLDOUT_START, HORIZON_START
from shelfcast.forecasting import accuracy, backtest, baselines
from shelfcast.inventory import replenishment, safety_stock, segments
from shelfcast.sources.tables import create_local_df
from tests import made_up
from tests.made_up import make_sales_history, line, prices

WINDOW_SCHEMA = """
    model string, is_baseline boolean, item_id string, store_id string, first_day int,
    forecast array<double>, actual array<bigint>, baseline array<double>, price double,
    dept_id string, demand_class string, abc_class string"""


@pytest.fixture
def series_of(spark, tmp_path):
    """Return a factory that builds series from each store's (price, daily units from day 1)."""

    def build(**stores):
        sales = [
            row
            for s, (_, units) in stores.items()
            for row in make_sales_history(units, store=s)
        ]
        price_rows = [
            row for s, (p, _) in stores.items() for row in prices(range(20), p, store=s)
        ]
        folder = made_up.write_folder(tmp_path, sales_raw=sales, sell_prices=price_rows)
        return RetailData(spark, folder).series

    return build


def window(model, store, first_day, daily_forecast, weekly_units=None, price=2.0):
    """Build a window row with a constant forecast and each week's sales on its first day."""
    actual = (
        [units for week_total in weekly_units for units in (week_total, *[0] * 6)]
        if weekly_units
        else [None] * 28
    )
    keys = (model, model == "mean28", made_up.ITEM, store, first_day)
    return (
        *keys,
        [daily_forecast] * 28,
        actual,
        [1.0] * 28,
        price,
        "FOODS_1",
        None,
        "A",
    )


def test_baseline_forecasts(series_of):
    series = series_of(CA_1=("1", [0, 0, 6, 0, 2, 0, 0, 0, 4, 1]))
    windows = baselines.build_baseline_windows(
        series, baselines.COMPARISON_BASELINES, [10]
    ).collect()
    forecasts = {row.model: row.forecast for row in windows}
    # Demand sizes 6, 2, 4 smooth to 6, 5.6, 5.44, and intervals 3, 2, 4 to 3, 2.9, 3.01.
    assert forecasts["croston_sba"] == approx([0.95 * 5.44 / 3.01] * 28)
    assert forecasts["mean28"] == approx([12 / 9] * 28)
    assert forecasts["seasonal_naive"] == [6, 0, 2, 0, 0, 0, 4] * 4
    assert forecasts["year_ago"] == [0] * 28


def test_wrmsse_wape_and_bias(series_of):
    series = series_of(CA_1=("1", [0, 2, 4, 2, 5, 5]), TX_1=("3", [1, 3, 1, 3, 1, 3]))
    windows = baselines.build_baseline_windows(
        series, ["mean28"], [5], **accuracy.wrmsse_features()
    )
    # Both series have a forecast of 2 and a scale of 2 (daily change since the first sale).
    # Their absolute errors are 3 and 1, and their revenue weights are 8 and 24.
    assert accuracy.wrmsse(windows).first().wrmsse == approx(
        (8 * 3 / 2 + 24 * 1 / 2) / 32
    )
    assert accuracy.bias(windows).first().bias == approx((8 - 14) / 14)
    assert accuracy.compute_mean_series_wape(windows).first().mean_wape == approx(
        (6 / 10 + 2 / 4) / 2
    )
    assert accuracy.compute_lead_time_wape(windows, [2]).first().wape == approx(
        (6 + 0) / 14
    )


@pytest.mark.parametrize("daily, recommended", [(4.0, "own"), (9.0, "mean28")])
def test_recommends_model_only_when_it_beats_baselines(
    spark, series_of, daily, recommended
):
    series = segments.add_abc_class(series_of(CA_1=("1", [1, 3] * 14 + [5] * 28)))
    model_windows = create_local_df(
        spark, [window("own", "CA_1", 29, daily)], WINDOW_SCHEMA
    )
    (row,) = backtest.recommend_by_class(
        model_windows, series, [29], ["mean28", "year_ago"]
    ).collect()
    abs_error = abs(daily - 5)
    expected_scores = (
        3 / 5,
        3 / 2,
        abs_error / 5,
        abs_error / 2,
        (daily - 5) / 5,
        1 - abs_error / 3,
    )
    assert row == ("A", 1, "mean28", *map(approx, expected_scores), recommended)


def test_series_crossing_abc_threshold_stays_in_higher_class(spark):
    def classify(*revenues):
        rows = [
            (f"item {n}", "CA_1", Decimal(revenue))
            for n, revenue in enumerate(revenues)
        ]
        revenue_df = create_local_df(
            spark, rows, "item_id string, store_id string, revenue decimal(38,2)"
        )
        return "".join(
            row.abc_class
            for row in sorted(segments.assign_abc_classes(revenue_df).collect())
        )

    assert classify(50, 30, 15, 5) == "AABC"
    assert classify(50, 29, 15, 5, 1) == "AAABC"


def test_safety_stock_is_nearest_rank_error_percentile(spark):
    # Twelve weeks with errors 1 to 12. The ranks round up: 90% of 12 is 10.8, and 95% is 11.4.
    rows = [
        window("own", "CA_1", 1 + 28 * n, 1.0, range(8 + 4 * n, 12 + 4 * n))
        for n in range(3)
    ]
    windows = create_local_df(
        spark, [*rows, window("own", "CA_1", HORIZON_START, 2.0)], WINDOW_SCHEMA
    )
    reorder_points = safety_stock.compute_reorder_points(windows).filter(
        "lead_days = 7"
    )
    actual = reorder_points.select(
        "service_pct", "safety_stock", "reorder_point", "stock_value"
    ).collect()
    assert sorted(actual) == [(90, 11, 25, 22), (95, 12, 26, 24), (98, 12, 26, 24)]


@pytest.fixture
def fast_and_slow(spark):
    """CA_1 has errors 1 to 12 under `own`, 7 lower under mean28. TX_1 has one sale of 40 units."""
    rows = [
        window(model, "CA_1", 1 + 28 * n, daily_forecast, range(1 + 4 * n, 5 + 4 * n))
        for model, daily_forecast in (("own", 0.0), ("mean28", 1.0))
        for n in range(3)
    ]
    rows += [window("own", "TX_1", 1, 0.0, [40, 0, 0, 0], price=None)]
    rows += [window("own", "TX_1", HORIZON_START, 0.5, price=None)]
    rows += [window(model, "CA_1", HORIZON_START, 2.0) for model in ("own", "mean28")]
    return create_local_df(spark, rows, WINDOW_SCHEMA)


def test_slow_mover_uses_pooled_segment_errors(fast_and_slow):
    model_windows = fast_and_slow.filter("model = 'own'")
    reorder_points = replenishment.compute_pooled_reorder_points(
        model_windows, [7], [90]
    ).drop("model", "item_id", "price")
    # The pooled errors are 0, 0, 0, 1 to 12 and 40, so the 90th percentile is the 15th value.
    assert sorted(reorder_points.collect()) == [
        ("CA_1", 7, 90, 12, False, 14, 11, 25, 22),
        ("TX_1", 7, 90, 4, True, 3.5, 12, 15.5, None),
    ]


def test_replenishment_plan_uses_best_available_method_per_series(fast_and_slow):
    assumptions = replenishment.ReplenishmentAssumptions(
        service_pct=90, order_cost=10, holding_rate=0.5
    )
    plan = replenishment.build_replenishment_plan(fast_and_slow, assumptions).drop(
        "item_id", "abc_class"
    )
    expected_eoq = math.sqrt(2 * (52 * 14) * 10 / (0.5 * 2))
    assert sorted(plan.collect()) == [
        ("CA_1", "mean28", True, 14, False, 4, 18, approx(expected_eoq)),
        ("TX_1", "own", False, 3.5, True, 12, 15.5, None),
    ]


def test_holding_cost_ignores_negative_stock_and_compares_matching_series(spark):
    stocks = [
        ("own", "CA_1", 4),
        ("own", "CA_2", -7),
        ("own", "CA_3", 10),
        ("mean28", "CA_1", 8),
    ]
    rows = [
        window(model, store, first_day, 1.0, [7 + error] * 4)
        for model, store, stock in stocks
        for first_day, error in ((1, stock), (HOLDOUT_START, 5))
    ]
    holdout_stock = safety_stock.evaluate_holdout_safety_stock(
        create_local_df(spark, rows, WINDOW_SCHEMA), "is_baseline"
    )
    costs = safety_stock.compute_holding_costs(
        holdout_stock.withColumnRenamed("model", "method"), rate=0.5
    )
    assert sorted(costs.filter("lead_days = 7 and service_pct = 95").collect()) == [
        ("mean28", True, 7, 95, 1, 1, 8, 16, 8, 1),
        ("own", False, 7, 95, 3, approx(1 / 3), 14, 28, 14, 0.5),
    ]


def test_causal_history_tolerates_overflow_from_barcode_entered_as_units(
    spark, tmp_path
):
    # The barcode is synthetic.
    barcode = 4_000_000_000_001
    sales = make_sales_history([1, 2, barcode, 1, barcode])
    folder = made_up.write_folder(
        tmp_path, sales_raw=sales, sell_prices=prices(range(1))
    )
    rows = (
        discover_queries()["causal_history"](spark, folder)
        .orderBy("days_hist")
        .collect()
    )
    assert [row.units_sq_hist for row in rows] == [None, 1, 5, None, None]
    assert rows[-1].units_hist == barcode + 4


def run_report(spark, folder, report_name):
    rows = discover_queries()[report_name](spark, folder).collect()
    return [(row.affected, row.evaluated) for row in sorted(rows)]


def test_completeness_report(spark, tmp_path):
    # CA_1 has weeks 0 and 2, and is priced in weeks 1 and 3. TX_1 has six days of week 0.
    sales = make_sales_history([0] * 6 + [1]) + make_sales_history(
        [0, 2] + [0] * 5, first_day=15
    )
    sales += make_sales_history([1] * 6, store="TX_1")
    log_entry = {
        "table_name": "SALES_RAW",
        "status": "SUCCESS",
        "batch_id": "a",
        "week_idx": 0,
    }
    folder = made_up.write_folder(
        tmp_path,
        sales_raw=sales,
        sell_prices=prices(range(1, 4, 2)),
        load_log=[log_entry | {"rows_loaded": 2, "loaded_at": datetime(2022, 1, 1)}],
    )
    week_and_series_counts = [(1, 3), (2, 2), (1, 2), (1, 2), (0, 1969)]
    launch_counts = [(7, 14), (7, 12), (1, 7), (7, 7), (2, 14), (1, 1)]
    assert run_report(spark, folder, "dq_completeness") == [
        *week_and_series_counts,
        *launch_counts,
        (1958, 1969),
    ]


def test_precision_report(spark, tmp_path):
    sales = make_sales_history([20, 20, 1, 20, 0, 20, 300]) + make_sales_history(
        [20, 20, 0, 9, 20, 20, 20], store="TX_1"
    )
    price_rows = (
        prices(range(3), "2.00")
        + prices(range(3, 4), "0.01")
        + prices(range(4, 5), "2.13")
    )
    folder = made_up.write_folder(tmp_path, sales_raw=sales, sell_prices=price_rows)
    day_counts = [(1, 7), (1, 1), (3, 14), (4, 14)]
    spike_counts = [(1, 2), (1, 14)]
    price_outlier_counts = [(1, 5)] * 3
    assert (
        run_report(spark, folder, "dq_precision")
        == day_counts + spike_counts + price_outlier_counts
    )
    details = dict(
        discover_queries()["dq_precision"](spark, folder)[
            "check_no", "detail"
        ].collect()
    )
    assert details[1] == "2011-01-31 (1 u)"
    assert (
        details[3]
        == "CA_1 2011-01-31 (1 u), TX_1 2011-01-31 (0 u), CA_1 2011-02-02 (0 u)"
    )


def test_consistency_and_validity_reports(spark, tmp_path):
    sales = [
        line(0, {"D_1": 1, "D_2": -1}),
        line(0, {"D_8": 1}, item="FOODS_1_002", id="mistyped"),
        line(277, {"D_1942": 1}, store="TX_1", dept_id="FOODS_2"),
    ]
    price_rows = prices(range(1)) + prices(range(1), "0", store="WI_1")
    folder = made_up.write_folder(tmp_path, sales_raw=sales, sell_prices=price_rows)
    consistency_counts = [
        (1, 3),
        (1, 3),
        (1, 2),
        (0, 2),
        (0, 2),
        (1, 2),
        (2, 3),
        (1, 2),
    ]
    assert run_report(spark, folder, "dq_consistency") == consistency_counts
    cell_counts = [(1, 4), (0, 4), (0, 4), (1, 4), (1, 4)]
    code_and_price_counts = [(0, 3), (1, 2), (0, 2)]
    assert (
        run_report(spark, folder, "dq_validity")
        == cell_counts + code_and_price_counts + [(0, 1969)] * 5
    )
