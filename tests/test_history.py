"""Tests that the latest valid cell is kept per day and deduplicating skewed series is lossless."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, desc, expr, lit, max_by, struct

from shelfcast import RetailData
from shelfcast.domain import (
    LAST_OBSERVED_DAY,
    LAST_OBSERVED_WEEK,
    LOAD_ORDER_COLUMNS,
    SERIES_KEYS,
)
from shelfcast.functions.days import parse_day_number
from shelfcast.operators.cells import validate_cells
from shelfcast.operators.history import explode_daily_rows, histories, lineage_field_on
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.weeks import deduplicate_line_weeks, to_line_weeks
from tests import made_up
from tests.compare import assert_tables_equal
from tests.made_up import line


def to_daily_rows(weeks):
    return explode_daily_rows(histories(weeks))


def test_keeps_last_loaded_valid_cell_per_day(spark, tmp_path):
    lines = [
        line(0, {"D_1": 1, "D_2": 1, "D_3": 1, "D_4": 1, "D_5": 1}, _source_file="b"),
        line(0, {"d_4": None, "d_3": -1, "d_2": 2}, _source_file="b"),
        line(0, {"D_1": 3, "D_6": 3}, _source_file="a"),
        line(
            1, {"D_5": 4, "D_8": 4}, _source_file="0", _loaded_at=datetime(2025, 1, 1)
        ),
        line(0, {"D_1": 5}, _source_file="c", state_id="TX"),
    ]
    data = RetailData(spark, made_up.write_folder(tmp_path, sales_raw=lines))
    actual = {
        row.d_num: row.units for row in explode_daily_rows(data.histories).collect()
    }
    assert actual == {1: 1, 2: 2, 3: 1, 4: 1, 5: 4, 6: 3, 8: 4}


def test_resolves_cells_by_name_and_drops_invalid_cells(spark, tmp_path):
    def make_cells(first_day, units, **renames):
        return {
            renames.get(f"D_{d}", f"D_{d}"): n for d, n in enumerate(units, first_day)
        }

    lines = [
        line(0, make_cells(1, [1, 2, -3, 4, 5, 6, 7])),
        line(1, make_cells(15, [1] * 7)),
        line(3, make_cells(22, [2] * 6, D_27="D_27,D_28")),
        line(4, make_cells(29, [None] * 7), store="CA_2"),
        line(277, make_cells(1940, [3] * 7)),
    ]
    data = RetailData(spark, made_up.write_folder(tmp_path, sales_raw=lines))
    days = sorted(row.d_num for row in explode_daily_rows(data.histories).collect())
    assert days == [1, 2, 4, 5, 6, 7, *range(15, 27), 1940, 1941]
    assert data.histories.count() == 1


def test_wide_and_long_formats_produce_same_daily_rows(spark, odd_folder):
    lines = RetailData(spark, odd_folder).lines
    valid_cells = validate_cells(lines).filter("defect is null")
    cells_by_day = valid_cells.groupBy(
        *SERIES_KEYS, parse_day_number(col("d")).alias("d_num")
    )
    last_loaded = cells_by_day.agg(
        max_by("units", struct(*LOAD_ORDER_COLUMNS)).alias("units")
    )
    assert_tables_equal(last_loaded, to_daily_rows(to_line_weeks(lines)))


def test_deduplication_preserves_daily_rows(spark, odd_folder):
    lines = RetailData(spark, odd_folder).lines
    weeks = to_line_weeks(lines)
    assert deduplicate_line_weeks(weeks).count() < weeks.count()
    assert_tables_equal(
        to_daily_rows(deduplicate_line_weeks(weeks)), to_daily_rows(weeks)
    )
    assert_tables_equal(
        to_daily_rows(deduplicate_line_weeks(deduplicate_line_weeks(weeks))),
        to_daily_rows(weeks),
    )


@pytest.mark.parametrize("files", [1, 4])
def test_skewed_series_is_deduplicated_before_aggregation(spark, tmp_path, files):
    duplicates = [
        line(0, {"D_1": n, "D_2": None if n % 2 else n}) for n in range(30_000)
    ]
    lines = duplicates + made_up.make_sales_history([1] * 70, store="TX_1")
    data = RetailData(spark, made_up.write_folder(tmp_path, files, sales_raw=lines))
    assert data.weeks.count() == 2 + 10
    assert data.histories.filter("store_id = 'CA_1'").first().units[:3] == [
        29_999,
        29_998,
        None,
    ]


def test_full_width_lines_deduplicate_to_one_row_per_week(spark, tmp_path):
    duplicates = [
        line(0, {f"D_{day}": n for day in range(1, LAST_OBSERVED_DAY + 1)})
        for n in range(30)
    ]
    data = RetailData(spark, made_up.write_folder(tmp_path, sales_raw=duplicates))
    assert data.weeks.count() == LAST_OBSERVED_WEEK + 1
    assert data.histories.first().units[:LAST_OBSERVED_DAY] == [29] * LAST_OBSERVED_DAY


def test_running_totals_continue_across_partitions_even_within_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn("amount", expr("if(id % 3 = 0, id, 7)"))
    order_by = [desc("amount"), "id"]
    totals = with_running_totals(df, order_by, rank=lit(1), so_far=col("amount"))
    expected, running_total = [], 0
    for rank, row in enumerate(
        sorted(df.collect(), key=lambda r: (-r.amount, r.id)), start=1
    ):
        running_total += row.amount
        expected.append((row.id, row.amount, rank, running_total))
    assert sorted(totals.collect()) == sorted(expected)


def test_codes_are_validated_once_per_line_not_per_cell(spark, odd_folder, capsys):
    validate_cells(RetailData(spark, odd_folder).lines).explain()
    (plan_node,) = [
        node for node in capsys.readouterr().out.splitlines() if "HOBBIES" in node
    ]
    assert "Generate explode(array(" in plan_node


def test_lineage_is_stored_per_week_unless_lines_share_a_week(spark, tmp_path):
    lines = [
        line(0, {"D_1": 1, "D_7": 1}),
        line(5, {"D_15": 1}),
        line(0, {"D_1": 1, "D_2": 1}, store="TX_1"),
        line(1, {"D_2": 1, "D_8": 1}, store="TX_1"),
    ]
    data = RetailData(spark, made_up.write_folder(tmp_path, sales_raw=lines))
    series = histories(data.weeks, "week_idx")
    assert {row.store_id: len(row.week_idx) for row in series.collect()} == {
        "CA_1": 3,
        "TX_1": 14,
    }
    daily_df = explode_daily_rows(series, "week_idx", "trace_step")
    actual = daily_df.select(
        "store_id", "d_num", lineage_field_on("week_idx", col("d_num"))
    ).collect()
    assert sorted(actual) == [
        *(("CA_1", 1, 0), ("CA_1", 7, 0), ("CA_1", 15, 5)),
        *(("TX_1", 1, 0), ("TX_1", 2, 1), ("TX_1", 8, 1)),
    ]
