"""Regression tests for the physical plan properties that keep queries fast at scale."""

import re
import shutil
from pathlib import Path

import pytest

from shelfcast import RetailData
from shelfcast.catalog import discover_queries
from shelfcast.operators.history import with_closures
from shelfcast.operators.weeks import deduplicate_line_weeks, to_line_weeks
from tests import made_up

BY_SERIES = ["item_id", "store_id"]
BY_SERIES_WEEK = [*BY_SERIES, "week"]
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InPandas",
    "InArrow",
)


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    def explain(query):
        discover_queries()[query](spark, odd_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return sorted(sorted(re.findall(r"\b([a-z]\w*)#", key)) for key in keys)


def test_file_and_directory_inputs_produce_same_plan(spark, tmp_path, capsys):
    source_dir = made_up.write_folder(
        tmp_path / "folders", sales_raw=made_up.make_sales_history([1] * 70)
    )
    (tmp_path / "files").mkdir()
    for table in Path(source_dir).iterdir():
        shutil.copy(table / "part-0.parquet", tmp_path / "files" / table.name)
    plans = []
    for folder in (source_dir, str(tmp_path / "files")):
        discover_queries()["wrmsse_sku"](spark, folder).explain("formatted")
        plans.append(
            re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
        )
    assert plans[0] == plans[1] != []


@pytest.mark.parametrize(
    "query",
    [
        *(
            "causal_history",
            "stockout_flags",
            "stockout_summary",
            "impute_stockout_days",
        ),
    ],
)
def test_open_day_queries_add_one_shuffle_each_for_prices_and_closures(plan_of, query):
    assert get_shuffle_keys(plan_of(query)) == [
        BY_SERIES,
        BY_SERIES,
        BY_SERIES_WEEK,
        ["store_id"],
    ]


@pytest.mark.parametrize(
    "query", ["censoring_sensitivity", "dq_precision", "series_profile"]
)
def test_queries_using_histories_twice_reuse_sales_exchange(
    spark, odd_folder, capsys, query
):
    result = discover_queries()[query](spark, odd_folder)
    result.collect()
    result.explain("formatted")
    reused = re.findall(
        r"ReusedExchange \[.*\]\nOutput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert any("line#" in columns for columns in reused)


def test_reshaping_to_long_format_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of("sales_long")


def test_cell_parsing_codegen_stays_under_8000_byte_jit_limit(
    spark, odd_folder, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    deduplicate_line_weeks(
        to_line_weeks(RetailData(session, odd_folder).lines)
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 6000


def test_skewed_store_partition_is_split_when_closures_cannot_be_broadcast(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    series = session.range(0, 9000, 1, 4).selectExpr(
        "id", "string(if(id % 3 = 0, id, 0)) store_id"
    )
    closures = session.range(50).selectExpr(
        "string(id) store_id", "date '2012-01-01' date"
    )
    joined = with_closures(series, closures)
    assert len(joined.collect()) == 9000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("query", ["baseline_zero"])
def test_sales_scan_stage_does_not_sort(spark, odd_folder, capsys, query):
    discover_queries()[query](spark, odd_folder).explain()
    above_scan = re.split(r"FileScan parquet .*cells#", capsys.readouterr().out)[0]
    scan_stage = above_scan.rsplit("Exchange hashpartitioning", 1)[1]
    assert "Generate posexplode" in scan_stage
    assert "Sort" not in scan_stage
