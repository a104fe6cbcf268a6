"""Boundary tests for stock-out rules, and brute-force checks of imputation and dispersion."""

import math
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from shelfcast import RetailData
from shelfcast.operators import queries, stockouts
from tests import made_up
from tests.compare import query_rows

FOLDER_FIXTURES = ["odd_folder", "sample_folder"]

# One store per case. Christmas is day 331, and store CA_8 is listed as closed on day 40.
CASES = {
    "CA_1": [1] * 28 + [0] * 14 + [1],
    "CA_2": [1] * 27 + [0] * 14 + [1],
    "CA_3": [1] * 28 + [0] * 13 + [1],
    "CA_4": [1] * 28 + [0] * 6 + [1],
    "CA_5": [0] * 50 + [1] * 28 + [0] * 7,
    "CA_6": [1] * 323 + [0] * 7 + [5] + [0] * 7 + [1],
    "CA_7": [0] * 100,
    "CA_8": [1] * 30 + [0] * 5 + [None] + [0] * 9 + [1],
    "CA_9": [2, 0] * 13 + [0, 2] + [0] * 7,
    "TX_1": [1] * 56 + [0] * 20 + [1] + [0] * 20,
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    return made_up.write_folder(
        tmp_path_factory.mktemp("runs"),
        sales_raw=[
            row
            for s, units in CASES.items()
            for row in made_up.make_sales_history(units, store=s)
        ],
        sell_prices=[row for s in CASES for row in made_up.prices(range(1), store=s)],
        store_closures=[{"store_id": "CA_8", "date": made_up.date_of(40)}],
    )


@pytest.fixture(scope="module")
def last_runs(spark, cases):
    runs = stockouts.find_zero_runs(RetailData(spark, cases).series).orderBy(
        "run_start_date"
    )
    return {run.store_id: run for run in runs.collect()}


@pytest.mark.parametrize(
    "store, length, rate, conservative, nb",
    [
        pytest.param("CA_1", 14, 1.0, True, True, id="on all limits"),
        pytest.param("CA_2", 14, None, False, False, id="a day of history short"),
        pytest.param("CA_3", 13, 1.0, False, True, id="a day short of two weeks"),
        pytest.param("CA_4", 6, 1.0, False, False, id="a day short of a week"),
        pytest.param("CA_5", 7, 1.0, False, True, id="zeros before the first sale"),
        pytest.param(
            "CA_6", 14, 1.0, True, True, id="a sale on Christmas breaks nothing"
        ),
        pytest.param(
            "CA_8", 13, 1.0, False, True, id="closed and unknown days don't count"
        ),
    ],
)
def test_stockout_rules_at_thresholds(last_runs, store, length, rate, conservative, nb):
    run = last_runs[store]
    assert (run.run_length, run.local_rate) == (length, rate)
    assert [run[flag] for flag in stockouts.FLAG_COLUMNS] == [conservative, nb]


def test_series_without_sales_has_no_zero_run(last_runs):
    assert "CA_7" not in last_runs


def test_variance_equal_to_mean_is_treated_as_poisson(last_runs):
    run = last_runs["CA_9"]
    assert (run.hist_mean, run.hist_var, run.nb_k) == (1.0, 1.0, None)


def test_imputed_values_enable_detection_of_next_stockout(spark, cases, last_runs):
    assert not last_runs["TX_1"][stockouts.RULE_FLAGS["conservative"]]
    imputed = (
        queries.impute_stockout_days(spark, cases).filter("store_id = 'TX_1'").collect()
    )
    assert [row.imputed_units for row in imputed] == pytest.approx([1.0] * 40)


def active_series(folder):
    aggregates = "list(date ORDER BY date) AS dates, list(units ORDER BY date) AS units"
    return query_rows(
        folder, f"SELECT item_id, store_id, {aggregates} FROM active GROUP BY ALL"
    )


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
def test_imputation_matches_sequential_reference(request, spark, folder):
    folder = request.getfixturevalue(folder)
    expected = {}
    for series in active_series(folder):
        history = []
        for is_zero, run in groupby(series["units"], lambda units: units == 0):
            run, recent = list(run), history[-56:]
            if (
                is_zero
                and len(run) >= 14
                and len(recent) >= 28
                and np.mean(recent) >= 0.999999
            ):
                dates = series["dates"][len(history) :][: len(run)]
                run = [np.mean(recent)] * len(run)
                key = (series["item_id"], series["store_id"])
                expected |= {(*key, date, dates[0]): run[0] for date in dates}
            history += run
    rows = queries.impute_stockout_days(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    assert {row[:4]: row.imputed_units for row in rows} == pytest.approx(expected)


def fit_dispersion_mle(units):
    counts, mean = Counter(units), np.mean(units)

    def log_likelihood(k):
        return sum(
            days * (math.lgamma(n + k) - math.lgamma(k) - k * math.log1p(mean / k))
            - days * n * math.log(k + mean)
            for n, days in counts.items()
        )

    low, high = 0.001, 1000
    while high / low > 1.00001:
        grid = np.geomspace(low, high, 21)
        best_idx = np.argmax([log_likelihood(k) for k in grid])
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, 20)]
    return low
