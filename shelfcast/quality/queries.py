"""Data quality reports and audits that run on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.dataset import RetailData
from shelfcast.domain import SERIES_KEYS
from shelfcast.operators.cells import filter_lines_with_days, filter_usable_lines
from shelfcast.operators.history import repartition_by_store, explode_daily_rows
from shelfcast.quality import anomalies, reports
from shelfcast.session import materialize

# The Saturday after the last delivery was due, and the following Monday.
FRESHNESS_CHECK_TIMES = (datetime(2026, 10, 10), datetime(2026, 10, 12))


def dq_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run 12 checks for missing weeks, rows, days and prices, and for pre-launch zeros."""
    data = RetailData(spark, input_dir)
    return reports.check_completeness(
        data.lines, data["load_log"], data.days, data.priced, data.prices
    )


def dq_precision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run 9 checks for abnormally low daily sales, sales spikes, and extreme or unusual prices."""
    data = RetailData(spark, input_dir)
    return reports.precision(data.histories, data.prices)


def dq_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run 8 checks for conflicting codes, incomplete catalogues and unmatched series."""
    data = RetailData(spark, input_dir)
    return reports.check_consistency(data["sales_raw"], data["sell_prices"])


def dq_validity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run 13 checks on ranges, formats and allowed values in sales, prices and the calendar."""
    data = RetailData(spark, input_dir)
    return reports.check_validity(data["sales_raw"], data["sell_prices"], data.days)


def chain_day_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare total daily sales with their 29-day rolling median to detect chain-wide closures."""
    return anomalies.detect_chain_anomalies(
        explode_daily_rows(RetailData(spark, input_dir).histories)
    )


def store_closure_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return store-days far below their 29-day rolling median, flagging known closures."""
    data = RetailData(spark, input_dir)
    daily_df = explode_daily_rows(repartition_by_store(data.histories))
    return anomalies.find_closure_candidates(daily_df, data["store_closures"])
