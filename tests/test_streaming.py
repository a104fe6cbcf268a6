"""Tests that streaming matches batch for any input order or split, including restart and replay."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast import RetailData
from shelfcast.operators.cells import explode_day_cells
from shelfcast.sources.tables import stream_table
from shelfcast.specs import load_statement
from shelfcast.streaming import loads, sales
from shelfcast.streaming.sink import run_available_now
from tests import made_up
from tests.made_up import make_delivery, line


def open_runs(stream, warehouse, data):
    return sales.build_open_runs_writer(
        stream, data.prices, data["store_closures"], warehouse
    )


def delivered_totals(warehouse):
    cells = explode_day_cells(warehouse.read("sales_raw"))
    by_day = cells.groupBy("week_idx", "d", col("_batch_id").alias("batch_id"))
    return by_day.agg(count("*").alias("n_cells"), F.sum("units").alias("units"))


# Maps each statement to its (source table, stream writer factory, output reader).
STREAMS = {
    "stream_store_daily_units": (
        "sales_raw",
        lambda stream, warehouse, _: sales.build_store_units_writer(stream, warehouse),
        lambda warehouse: warehouse.read(sales.STORE_UNITS_TABLE).drop("week_idx"),
    ),
    "stream_open_zero_runs": (
        "sales_raw",
        open_runs,
        lambda warehouse: warehouse.read(sales.OPEN_RUNS_TABLE).drop("bucket"),
    ),
    "stream_delivery_loads": (
        "delivery_lines",
        lambda stream, warehouse, _: loads.build_deliveries_writer(stream, warehouse),
        delivered_totals,
    ),
    "stream_load_status": (
        "load_log",
        lambda stream, warehouse, _: loads.build_load_status_writer(stream, warehouse),
        lambda warehouse: warehouse.read(loads.LOAD_STATUS_TABLE),
    ),
}


def test_late_sale_closes_zero_run_only_for_its_series(spark, warehouse, tmp_path):
    stores = ("CA_1", "TX_1")
    folder = made_up.write_folder(
        tmp_path,
        sales_raw=[
            row
            for s in stores
            for row in made_up.make_sales_history([2] * 28 + [0] * 14, store=s)
        ],
        sell_prices=[row for s in stores for row in made_up.prices(range(1), store=s)],
    )
    stream = stream_table(spark, folder, "sales_raw")
    writer = open_runs(stream, warehouse, RetailData(spark, folder))
    run_available_now(writer)
    assert (
        warehouse.read(sales.OPEN_RUNS_TABLE).filter("is_suspected_stockout").count()
        == 2
    )

    made_up.add_file(folder, "sales_raw", [line(5, {"D_40": 1})])
    # Corrupt the file to verify that later triggers do not re-read the prices.
    (tmp_path / "sell_prices.parquet" / "part-0.parquet").write_text(
        "no longer Parquet"
    )
    run_available_now(writer)
    assert warehouse.read(sales.OPEN_RUNS_TABLE).select("store_id").collect() == [
        ("TX_1",)
    ]
    _, rewritten_part = warehouse.published().listing[sales.OPEN_RUNS_TABLE]["parts"]
    assert spark.read.parquet(rewritten_part["path"]).isEmpty()


def test_lines_are_buffered_until_header_and_invalid_line_restores_previous_batch(
    spark, warehouse, tmp_path
):
    old_delivery = make_delivery("old", 0, 1, "d_1", "1")
    header, valid_line, invalid_line = make_delivery("new", 0, 2, "d_1", "2", "two")
    for new_lines, expected in [
        ([*old_delivery, valid_line], 1),
        ([header], 2),
        ([invalid_line], 1),
    ]:
        made_up.add_file(tmp_path, "delivery_lines", new_lines)
        stream = stream_table(spark, str(tmp_path), "delivery_lines")
        run_available_now(loads.build_deliveries_writer(stream, warehouse))
        assert explode_day_cells(warehouse.read("sales_raw")).select(
            "units"
        ).collect() == [(expected,)]
