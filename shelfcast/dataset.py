"""Access to a directory of input tables and the cleaned views that most jobs start from."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.domain import WINDOW_DAYS
from shelfcast.operators import calendar, cells, history, prices
from shelfcast.operators.weeks import get_deduplicated_line_weeks
from shelfcast.sources.tables import read_table
from shelfcast.sources.warehouse import Warehouse


class RetailData:
    """Views over a directory of NAME.parquet tables or the current snapshot of a warehouse.

    The views are lazy query plans; this class does not cache any rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._published = Warehouse(spark, folder).published()

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name in self._published:
            return self._published[table_name]
        return read_table(self.spark, self.folder, table_name)

    @cached_property
    def days(self) -> DataFrame:
        """Calendar dimension with day numbers and flags."""
        return calendar.build_calendar_days(self["calendar"])

    @cached_property
    def lines(self) -> DataFrame:
        """Raw sales, one row per delivered line."""
        return self["sales_raw"]

    @cached_property
    def submissions(self) -> DataFrame:
        """Submitted forecasts, including resubmissions."""
        return self["submitted_forecasts"]

    @cached_property
    def cells(self) -> DataFrame:
        """Raw sales exploded to one row per day cell, before cleaning."""
        return cells.explode_day_cells(self.lines)

    @cached_property
    def weeks(self) -> DataFrame:
        """Valid, deduplicated sales as line weeks. The calendar bounds the row count per series."""
        return get_deduplicated_line_weeks(self.lines)

    @cached_property
    def histories(self) -> DataFrame:
        """One row per valid series, with daily sales in the `units` array."""
        return history.histories(self.weeks)

    @cached_property
    def prices(self) -> DataFrame:
        """One valid price per series and week."""
        return prices.get_weekly_prices(self["sell_prices"], self["calendar"])

    @cached_property
    def priced(self) -> DataFrame:
        """Sales histories enriched with `prices` and `launch_week`."""
        return prices.with_prices(self.histories, self.prices)

    @cached_property
    def series(self) -> DataFrame:
        """Priced histories with `open_units`, the units on days when a sale was possible."""
        return self._opened(self.priced)

    @cached_property
    def scored_series(self) -> DataFrame:
        """`series`, truncated to start one window before the earliest submitted forecast.

        Most metrics need no older history, and filtering it out early reduces the shuffle size.
        """
        (min_first_day,) = self["submitted_forecasts"].agg(F.min("first_day")).first()
        recent_df = self.weeks.filter(
            col("week") >= ((min_first_day or 0) - WINDOW_DAYS - 1) // 7
        )
        return self._opened(
            prices.with_prices(history.histories(recent_df), self.prices)
        )

    def _opened(self, priced_df: DataFrame) -> DataFrame:
        return history.with_open_units(
            history.with_closures(priced_df, self["store_closures"])
        )
