"""Tests that delivery loads and full refreshes map columns by name and are atomic and idempotent."""

import gzip
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from shelfcast.operators.cells import explode_day_cells
from shelfcast.plans.full_refresh import REQUIRED_COLUMNS, LoadFailure, refresh_tables
from shelfcast.sources import files
from shelfcast.sources.tables import SCHEMAS, create_local_df
from shelfcast.sources.typed_csv import read_typed_csv

PRICE_HEADER = "store_id,item_id,wm_yr_wk,sell_price"
LINE_FIELDS = ("source_file", "line_no", "line", "batch_id", "week_idx", "arrived_at")


class SimulatedCrash(BaseException):
    """Simulates a process crash, which retry logic cannot catch."""


def create_delivery_lines_df(spark, *deliveries):
    rows = [
        tuple(row[field] for field in LINE_FIELDS)
        for delivery in deliveries
        for row in delivery
    ]
    return create_local_df(spark, rows, SCHEMAS["delivery_lines"])


def read_stored_units(warehouse):
    return sorted(
        explode_day_cells(warehouse.read("sales_raw")).select("d", "units").collect()
    )


@pytest.fixture
def refresh(warehouse, tmp_path):
    def run(**csv_by_table):
        for table, csv_text in csv_by_table.items():
            (tmp_path / f"{table}.csv").write_text(csv_text)
        return refresh_tables(
            warehouse, {table: str(tmp_path / f"{table}.csv") for table in csv_by_table}
        )

    return run


def test_full_refresh_maps_columns_by_name_and_overwrites_table(warehouse, refresh):
    refresh(sell_prices=f"{PRICE_HEADER}\nold,old\n")
    header = "SELL_PRICE,a.b,Item_Id,STORE_ID,wm_yr_wk"
    batch_id = refresh(
        sell_prices=header + '\n1.5,x," a,""b""\n\\", CA_1 \n,x,"",\n',
        store_closures="date,store_id\n2012-06-19,TX_1\n",
    )
    rows = warehouse.read("sell_prices").collect()
    populated_row = (" CA_1 ", ' a,"b"\n\\', None, Decimal("1.50"))
    null_row = (None,) * 4
    assert [row[:4] for row in rows] == [populated_row, null_row]
    assert all(row["_batch_id"] == batch_id for row in rows)
    assert all("sell_prices.csv" in row["_source_file"] for row in rows)
    assert warehouse.read("store_closures").collect() == [
        ("TX_1", date(2012, 6, 19), None, None)
    ]
    log_entries = warehouse.read("load_log").filter(
        f"batch_id = '{batch_id}' and status = 'SUCCESS'"
    )
    logged_counts = dict(log_entries.select("table_name", "rows_loaded").collect())
    assert logged_counts == {"SELL_PRICES": 2, "STORE_CLOSURES": 1}


@pytest.mark.parametrize(
    "table, column, good, bad",
    [
        ("sell_prices", "sell_price", "1.20", "1.234"),
        ("sell_prices", "wm_yr_wk", "11101", "9" * 2000),
        ("calendar", "date", "2011-01-29", "2011"),
    ],
    ids=["third decimal", "too large", "bare year"],
)
def test_type_mismatch_fails_load_and_preserves_table(
    warehouse, refresh, table, column, good, bad
):
    header = ",".join(dict.fromkeys([column, *REQUIRED_COLUMNS[table]]))
    refresh(**{table: f"{header}\n{good}\n"})
    with pytest.raises(LoadFailure, match=column):
        refresh(**{table: f"{header}\n{good}\n{good}\n{bad}\n"})
    assert [str(row[column]) for row in warehouse.read(table).collect()] == [good]
    (failure,) = warehouse.read("load_log").filter("status = 'FAILED'").collect()
    assert 0 < len(failure.error_message) <= 1000


def test_renamed_price_column_fails_load_and_preserves_table(warehouse, refresh):
    refresh(sell_prices=f"{PRICE_HEADER}\nCA_1,a,11101,1.50\n")
    with pytest.raises(LoadFailure, match="lacks the columns sell_price"):
        refresh(sell_prices="store_id,item_id,wm_yr_wk,price\nCA_1,a,11101,2.50\n")
    assert warehouse.read("sell_prices").first().sell_price == Decimal("1.50")
    assert warehouse.read("load_log").filter("status = 'FAILED'").count() == 1


@pytest.mark.parametrize("field", ['a,"b"', "a\nb"], ids=["quotes", "line break"])
def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, field):
    escaped_field = field.replace('"', '""')
    (tmp_path / "large.csv").write_text("n,text\n" + f'1,"{escaped_field}"\n' * 3000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    schema = StructType.fromDDL("n int, text string")
    df = read_typed_csv(session, str(tmp_path / "large.csv"), schema, required=["n"])
    assert df.groupBy("n", "text").count().collect() == [(1, field, 3000)]
    assert (df.rdd.getNumPartitions() > 8) == ("\n" not in field)
