"""Streaming writers that update sales tables as new weeks, late rows and corrections arrive.

Corrections can arrive years late, so a state store could never evict anything. State is instead
kept in a table of deduplicated line weeks, and each micro-batch rewrites only the affected weeks.
The most recently loaded cell always wins, so updates are idempotent and order-independent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.domain import SERIES_KEYS
from shelfcast.functions.days import date_to_day, day_to_week
from shelfcast.insights.totals import aggregate_store_days
from shelfcast.operators import history
from shelfcast.operators.prices import with_prices
from shelfcast.operators.stockouts import find_open_zero_runs
from shelfcast.operators.weeks import (
    deduplicate_line_weeks,
    get_deduplicated_line_weeks,
)
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Tables, Warehouse
from shelfcast.streaming.sink import build_warehouse_writer

STORE_UNITS_TABLE = "store_daily_units"
STORE_UNITS_SCHEMA = (
    "store_id string, date date, units bigint, n_series bigint, week_idx int"
)

OPEN_RUNS_TABLE = "open_zero_runs"
OPEN_RUNS_SCHEMA = """
    item_id string, store_id string, last_sale_date date, run_length bigint, local_rate double,
    is_suspected_stockout boolean, bucket int"""

# Rows are stored sorted by the hash bucket of their series. Reading a few series can then skip
# Parquet pages using their statistics, and updating a few series rewrites only their buckets.
NUM_BUCKETS = 1024


def build_store_units_writer(
    raw_sales: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that recomputes daily units and series counts per store for affected weeks."""

    def update_tables(tables: Tables, micro_batch: DataFrame) -> None:
        state_table = f"{STORE_UNITS_TABLE}_state"
        if weeks := _merge_micro_batch(tables, state_table, micro_batch):
            # Offset histories to start at the first affected week, avoiding years of leading nulls.
            line_weeks = _as_line_weeks(tables.of_weeks(state_table, weeks))
            offset_histories = history.histories(
                line_weeks.withColumn("week", col("week") - min(weeks))
            )
            daily_sales = history.explode_daily_rows(offset_histories).withColumn(
                "d_num", col("d_num") + 7 * min(weeks)
            )
            totals = aggregate_store_days(daily_sales)
            totals_with_week = totals.withColumn(
                "week_idx", day_to_week(date_to_day(col("date")))
            )
            tables.replace_weeks(STORE_UNITS_TABLE, totals_with_week, weeks)

    with warehouse.transaction() as tables:
        tables.create(STORE_UNITS_TABLE, STORE_UNITS_SCHEMA)
    return build_warehouse_writer(
        raw_sales, warehouse, STORE_UNITS_TABLE, update_tables
    )


def build_open_runs_writer(
    raw_sales: DataFrame, prices: DataFrame, closures: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that recomputes ongoing zero-sales runs for affected series.

    Prices only determine when a series launched, so each series' first price is precomputed once.
    """
    state_table = f"{OPEN_RUNS_TABLE}_state"
    launches_table = f"{OPEN_RUNS_TABLE}_launches"

    def update_tables(tables: Tables, micro_batch: DataFrame) -> None:
        if not _merge_micro_batch(tables, state_table, micro_batch):
            return
        affected_keys = materialize(micro_batch.select(*SERIES_KEYS).distinct())
        buckets = [
            bucket
            for (bucket,) in affected_keys.select(_bucket_id()).distinct().collect()
        ]
        state_df, first_prices = (
            tables[table]
            .filter(col("bucket").isin(buckets))
            .join(affected_keys, list(SERIES_KEYS), "semi")
            for table in (state_table, launches_table)
        )
        series = with_prices(history.histories(_as_line_weeks(state_df)), first_prices)
        updated_runs = find_open_zero_runs(
            history.with_open_units(history.with_closures(series, closures))
        )
        unchanged_runs = tables.of_weeks(OPEN_RUNS_TABLE, buckets).join(
            affected_keys, list(SERIES_KEYS), "left_anti"
        )
        merged_runs = unchanged_runs.unionByName(
            updated_runs.withColumn("bucket", _bucket_id())
        )
        tables.replace_weeks(OPEN_RUNS_TABLE, merged_runs, buckets)

    first_price_aggs = F.min("week").alias("week"), min_by("sell_price", "week").alias(
        "sell_price"
    )
    with warehouse.transaction() as tables:
        tables.create(OPEN_RUNS_TABLE, OPEN_RUNS_SCHEMA, key="bucket")
        tables.replace(
            launches_table,
            _sort_by_bucket(prices.groupBy(*SERIES_KEYS).agg(*first_price_aggs)),
        )
    return build_warehouse_writer(raw_sales, warehouse, OPEN_RUNS_TABLE, update_tables)


def _merge_micro_batch(
    tables: Tables, state_table: str, micro_batch: DataFrame
) -> list[int]:
    """Upsert a micro-batch into the state table and return the affected weeks."""
    line_weeks = materialize(get_deduplicated_line_weeks(micro_batch))
    weeks = [week for (week,) in line_weeks.select("week").distinct().collect()]
    if weeks:
        if state_table in tables:
            line_weeks = deduplicate_line_weeks(
                line_weeks.unionByName(
                    _as_line_weeks(tables.of_weeks(state_table, weeks))
                )
            )
        tables.replace_weeks(
            state_table,
            _sort_by_bucket(line_weeks.withColumnRenamed("week", "week_idx")),
            weeks,
        )
    return weeks


def _as_line_weeks(state_df: DataFrame) -> DataFrame:
    return state_df.withColumnRenamed("week_idx", "week").drop("bucket")


def _bucket_id() -> Column:
    return pmod(F.hash(*SERIES_KEYS), lit(NUM_BUCKETS))


def _sort_by_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", _bucket_id()).sortWithinPartitions("bucket")
