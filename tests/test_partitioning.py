"""Tests that sales partitions stay small even when the session sets few shuffle partitions."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast import RetailData
from shelfcast.catalog import discover_queries
from shelfcast.domain import LAST_OBSERVED_DAY
from shelfcast.forecasting.windows import build_submitted_windows
from shelfcast.operators.ordering import with_running_totals
from shelfcast.session import materialize
from tests import made_up
from tests.compare import assert_tables_equal
from tests.test_query_plans import BY_SERIES, BY_SERIES_WEEK, get_shuffle_keys

STORES = [f"CA_{number}" for number in range(1, 25)]


@pytest.fixture(scope="module")
def bulky_folder(tmp_path_factory):
    # Random batch IDs inflate the file size without requiring many rows.
    rng, lines, prices = random.Random(0), [], []
    for store in STORES:
        units = rng.choices([0, 1, 2, 50], [60, 30, 9, 1], k=LAST_OBSERVED_DAY)
        lines += made_up.make_sales_history(units, store=store)
        prices += made_up.prices(range(282), store=store)
    lines = [line | {"_batch_id": rng.randbytes(1400).hex()} for line in lines]
    folder = tmp_path_factory.mktemp("bulky")
    made_up.write_folder(folder, sales_raw=lines, sell_prices=prices)
    assert (
        16
        < Path(folder, "sales_raw.parquet/part-0.parquet").stat().st_size / 2**20
        <= 20
    )
    return str(folder)


@pytest.fixture
def narrow(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def test_large_sales_use_multiple_partitions_without_extra_shuffles(
    narrow, bulky_folder, capsys
):
    histories = RetailData(narrow, bulky_folder).histories
    assert histories.select(spark_partition_id()).distinct().count() == 5
    histories.explain("formatted")
    assert get_shuffle_keys(capsys.readouterr().out) == [BY_SERIES, BY_SERIES_WEEK]


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_session_partition_count_is_kept_when_sufficient(
    narrow, bulky_folder, capsys, setting
):
    narrow.conf.set(f"spark.sql.{setting}", "40")
    RetailData(narrow, bulky_folder).histories.explain()
    assert capsys.readouterr().out.count(", 40), REPARTITION_BY_COL") == 2


@pytest.mark.parametrize(
    "query",
    [
        "baseline_zero",
        "annual_growth",
        "approx_active_series",
        "baseline_croston_sba",
        "baseline_moving_mean",
        "baseline_seasonal_naive",
        "baseline_year_ago",
        "baseline_year_ago_growth",
        "chain_day_anomalies",
        "dq_completeness",
        "event_effect",
        "history_coverage",
        "intermittency_class",
    ],
)
def test_both_sales_shuffles_scale_with_file_size_and_preserve_results(
    spark, narrow, bulky_folder, capsys, query
):
    result = discover_queries()[query](narrow, bulky_folder)
    result.explain()
    assert capsys.readouterr().out.count(", 5), REPARTITION_BY_NUM") == 2
    assert_tables_equal(result, discover_queries()[query](spark, bulky_folder))


@pytest.mark.parametrize(
    "query",
    ["annual_growth", "store_daily_units", "store_closure_candidates", "dq_precision"],
)
def test_store_daily_totals_rebalance_by_store(narrow, bulky_folder, capsys, query):
    discover_queries()[query](narrow, bulky_folder).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        "hashpartitioning(store_id#" in s and ", 5), REBALANCE" in s for s in plan_lines
    )


def test_joining_prices_and_closures_preserves_partition_count(
    spark, narrow, bulky_folder
):
    series = RetailData(narrow, bulky_folder).series
    assert series.rdd.getNumPartitions() == 5
    assert sorted(series.collect()) == sorted(
        RetailData(spark, bulky_folder).series.collect()
    )


def scale_file_sizes(session, factor):
    """Multiply the session's file size estimates by `factor` and return the session."""
    session.conf.set("spark.sql.sources.fileCompressionFactor", str(factor))
    return session


def get_scan_stages(df, column, capsys):
    """Return the plan text between each scan of `column` and the nearest shuffle above it."""
    df.explain()
    *fragments, _ = re.split(rf"FileScan parquet .*{column}#", capsys.readouterr().out)
    assert fragments
    return [
        fragment.rsplit("Exchange hashpartitioning", 1)[1] for fragment in fragments
    ]


@pytest.mark.parametrize(
    "query",
    [
        "approx_active_series",
        "baseline_croston_sba",
        "baseline_moving_mean",
        "baseline_seasonal_naive",
        "baseline_year_ago",
        "baseline_year_ago_growth",
        "chain_day_anomalies",
        "dq_completeness",
        "event_effect",
        "history_coverage",
        "intermittency_class",
    ],
)
def test_large_sales_scan_does_not_buffer_input_split(
    narrow, bulky_folder, capsys, query
):
    result = discover_queries()[query](scale_file_sizes(narrow, 80), bulky_folder)
    (stage,) = get_scan_stages(result, "cells", capsys)
    assert ", 200), REPARTITION_BY_NUM" in stage


def test_partition_count_grows_when_partitions_exceed_split_size(
    narrow, bulky_folder, capsys
):
    histories = RetailData(scale_file_sizes(narrow, 1000), bulky_folder).histories
    (stage,) = get_scan_stages(histories, "cells", capsys)
    assert 4000 < int(re.search(r"(\d+)\), REPARTITION_BY_NUM", stage)[1]) <= 5000


def test_weekly_prices_are_repartitioned_by_file_size_before_aggregation(
    narrow, tmp_path, capsys
):
    # Random batch IDs make the price table much larger than the calendar.
    rng, rows = random.Random(0), []
    for store in STORES:
        rows += made_up.prices(range(9), "1.00", store=store)
        rows += made_up.prices(range(9), "2.00", store=store)
    rows = [row | {"_batch_id": rng.randbytes(1200).hex()} for row in rows]
    folder = made_up.write_folder(tmp_path, sell_prices=rows)
    prices = RetailData(scale_file_sizes(narrow, 10), folder).prices
    (stage,) = get_scan_stages(prices, "sell_price", capsys)
    assert ", 3), REPARTITION_BY_NUM" in stage
    assert "Aggregate" not in stage
    expected = sorted((store, week, 2) for store in STORES for week in range(9))
    assert sorted(prices.select("store_id", "week", "sell_price").collect()) == expected


def test_submitted_forecasts_are_repartitioned_by_file_size_before_sorting(
    narrow, odd_folder, capsys
):
    data = RetailData(scale_file_sizes(narrow, 1000), odd_folder)
    series = data.histories.withColumnRenamed("units", "open_units")
    windows = build_submitted_windows(data.submissions, series)
    for stage in get_scan_stages(windows, "first_day", capsys):
        assert "REPARTITION_BY_NUM" in stage
        assert "Aggregate" not in stage
    windows.explain()
    assert ", 1), ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_running_totals_preserve_partition_count_of_materialized_input(narrow):
    df = materialize(narrow.range(0, 100, numPartitions=6))
    totals = with_running_totals(df, ["id"], so_far=col("id"))
    assert totals.rdd.getNumPartitions() == 6
    assert sorted(totals.collect()) == [(n, n * (n + 1) // 2) for n in range(100)]
