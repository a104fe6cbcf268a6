"""Tests that approximate aggregates stay within their stated error bounds."""

import pytest

from shelfcast.insights.queries import approx_active_series
from shelfcast.inventory.queries import approx_error_percentiles
from tests.compare import query_rows

pytestmark = pytest.mark.parametrize(
    "folder", ["odd_folder", "sample_folder", "empty_folder"]
)

ACTIVE_SERIES_SQL = """
    SELECT period, state, count(DISTINCT (item_id, store_id)) AS n
    FROM (
        SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y')]) AS period
        FROM (SELECT *, unnest([state_id, 'ALL']) AS state FROM daily WHERE units > 0)
    ) GROUP BY ALL"""

WEEKLY_ERRORS_SQL = """
    SELECT model, store, list(error::DOUBLE ORDER BY error) AS errors
    FROM (SELECT *, unnest([store_id, 'ALL']) AS store FROM blocks WHERE lead_days = 7)
    GROUP BY ALL"""


def test_approx_active_series_within_five_percent(request, spark, folder):
    folder = request.getfixturevalue(folder)
    exact_counts = {
        (row["period"], row["state"]): row["n"]
        for row in query_rows(folder, ACTIVE_SERIES_SQL)
    }
    approx_counts = {
        row[:2]: row.active_series
        for row in approx_active_series(spark, folder).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_error_percentiles_within_half_a_percentile(request, spark, folder):
    folder = request.getfixturevalue(folder)
    exact_errors = {
        (row["model"], row["store"]): row["errors"]
        for row in query_rows(folder, WEEKLY_ERRORS_SQL)
    }
    rows = approx_error_percentiles(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, p) for k in exact_errors for p in (90, 95, 98)
    )
    for row in rows:
        errors = exact_errors[row.model, row.store_id]
        min_rank, max_rank = (
            -(-len(errors) * (10 * row.service_pct + offset) // 1000)
            for offset in (-5, 5)
        )
        assert row.n_blocks == len(errors)
        assert errors[min_rank - 1] <= row.safety_stock <= errors[max_rank - 1]
