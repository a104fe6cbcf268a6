"""Warehouse jobs that read a directory of input tables and write to a new scratch warehouse."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import SERIES_KEYS
from shelfcast.operators.cells import explode_day_cells
from shelfcast.sources.tables import read_table, create_local_df
from shelfcast.sources.warehouse import Warehouse

# The first weekly run at which every week's delivery has been due for at least a week.
FINAL_RUN_TIME = datetime(2026, 10, 10, 6)
