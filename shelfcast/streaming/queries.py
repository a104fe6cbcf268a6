"""Queries that run each stream over all available input, writing to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.dataset import RetailData
from shelfcast.operators.cells import explode_day_cells
from shelfcast.sources.tables import stream_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import loads, sales
from shelfcast.streaming.sink import run_available_now


def stream_delivery_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV deliveries and return daily totals for each week's latest valid batch."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        loads.build_deliveries_writer(
            stream_table(spark, data_dir, "delivery_lines"), warehouse
        )
    )
    return (
        explode_day_cells(warehouse.read("sales_raw"))
        .groupBy("week_idx", "d", col("_batch_id").alias("batch_id"))
        .agg(count("*").alias("n_cells"), F.sum("units").alias("units"))
    )


def stream_store_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return the resulting daily units per store."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        sales.build_store_units_writer(
            stream_table(spark, data_dir, "sales_raw"), warehouse
        )
    )
    return warehouse.read(sales.STORE_UNITS_TABLE).drop("week_idx")


def stream_open_zero_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return the series with an ongoing run of zero sales."""
    data = RetailData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_sales = stream_table(spark, data_dir, "sales_raw")
    run_available_now(
        sales.build_open_runs_writer(
            raw_sales, data.prices, data["store_closures"], warehouse
        )
    )
    return warehouse.read(sales.OPEN_RUNS_TABLE).drop("bucket")


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load log and return each week's latest load status and failure count."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        loads.build_load_status_writer(
            stream_table(spark, data_dir, "load_log"), warehouse
        )
    )
    return warehouse.read(loads.LOAD_STATUS_TABLE)
