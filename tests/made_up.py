"""Builders for test input rows. All data is synthetic."""

import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.domain import (
    ID_COLUMNS,
    FIRST_DATE,
    FIRST_DELIVERY_DUE,
    LAST_CALENDAR_DAY,
)
from shelfcast.sources.tables import FORECAST_COLUMNS

ITEM, STORE = "FOODS_1_001", "CA_1"

_TEXT = pa.string()
_WHOLE = pa.int64()
_TIME = pa.timestamp("us")
_LINEAGE_TYPES = {"_source_file": _TEXT, "_batch_id": _TEXT, "_loaded_at": _TIME}
_STATIC_LINEAGE = {
    "_source_file": "static.csv",
    "_batch_id": "static",
    "_loaded_at": FIRST_DELIVERY_DUE,
}


def _columns_of_type(data_type: pa.DataType, column_names: str) -> dict:
    return dict.fromkeys(column_names.split(), data_type)


COLUMN_TYPES = {
    "sales_raw": dict.fromkeys(ID_COLUMNS, _TEXT)
    | {"cells": pa.list_(pa.struct({"name": _TEXT, "units": _WHOLE}))}
    | _columns_of_type(_WHOLE, "week_idx _source_row")
    | _LINEAGE_TYPES,
    "delivery_lines": _columns_of_type(_TEXT, "source_file line batch_id")
    | _columns_of_type(_WHOLE, "line_no week_idx")
    | {"arrived_at": _TIME},
    "sell_prices": _columns_of_type(_TEXT, "store_id item_id")
    | {"wm_yr_wk": _WHOLE, "sell_price": pa.decimal128(10, 2)}
    | _LINEAGE_TYPES,
    "calendar": {"date": pa.date32()}
    | _columns_of_type(_WHOLE, "wm_yr_wk wday month year snap_ca snap_tx snap_wi")
    | _columns_of_type(
        _TEXT, "weekday d event_name_1 event_type_1 event_name_2 event_type_2"
    )
    | _LINEAGE_TYPES,
    "store_closures": _columns_of_type(_TEXT, "store_id reason")
    | {"date": pa.date32(), "units": _WHOLE},
    "load_log": _columns_of_type(
        _TEXT, "batch_id flow_id status table_name error_message source_file"
    )
    | _columns_of_type(_WHOLE, "week_idx rows_loaded")
    | {"loaded_at": _TIME},
    "earlier_release": dict.fromkeys(ID_COLUMNS, _TEXT) | {"units": pa.list_(_WHOLE)},
    "submitted_forecasts": _columns_of_type(_WHOLE, "submission_id first_day")
    | _columns_of_type(_TEXT, "model item_id store_id")
    | dict.fromkeys(FORECAST_COLUMNS, pa.decimal128(9, 3))
    | {"submitted_at": _TIME},
}

_row_numbers = itertools.count(1)


def date_of(day: int) -> date:
    return FIRST_DATE + timedelta(days=day - 1)


def fiscal_week(week_idx: int) -> int:
    """Return the 1YYWW code for a zero-based week index. The third fiscal year has 53 weeks."""
    for year, num_weeks in enumerate((52, 52, 53, 52, 52, 52), start=111):
        if week_idx < num_weeks:
            return year * 100 + week_idx + 1
        week_idx -= num_weeks
    raise ValueError(week_idx)


def calendar() -> list[dict]:
    rows = []
    for day in range(1, LAST_CALENDAR_DAY + 1):
        row_date = date_of(day)
        row = _STATIC_LINEAGE | {
            "date": row_date,
            "d": f"d_{day}",
            "wm_yr_wk": fiscal_week((day - 1) // 7),
            "weekday": row_date.strftime("%A"),
            "wday": (day - 1) % 7 + 1,
            "month": row_date.month,
            "year": row_date.year,
            "snap_ca": int(row_date.day <= 10),
            "snap_tx": int(row_date.day <= 15 and row_date.day % 2 == 1),
            "snap_wi": int(5 <= row_date.day <= 14),
        }
        if (row_date.month, row_date.day) == (12, 25):
            row |= {"event_name_1": "Christmas", "event_type_1": "National"}
        elif day % 364 == 9:
            row |= {"event_name_1": "CupFinal", "event_type_1": "Sporting"}
        rows.append(row)
    return rows


def codes(item: str = ITEM, store: str = STORE) -> dict:
    category, department, _ = item.split("_")
    values = (
        f"{item}_{store}_evaluation",
        item,
        f"{category}_{department}",
        category,
        store,
    )
    return dict(zip(ID_COLUMNS, (*values, store.split("_")[0]), strict=True))


def line(
    week: int, cells: dict, item: str = ITEM, store: str = STORE, **overrides
) -> dict:
    """Build a raw sales row from units keyed by column name. Each call increments `_source_row`."""
    return {
        **codes(item, store),
        "cells": [{"name": name, "units": units} for name, units in cells.items()],
        "week_idx": week,
        "_source_file": f"week_{week}.csv",
        "_source_row": next(_row_numbers),
        "_batch_id": f"batch_{week}",
        "_loaded_at": FIRST_DELIVERY_DUE + timedelta(weeks=week, hours=6),
        **overrides,
    }


def make_sales_history(
    daily_units: list, item: str = ITEM, store: str = STORE, first_day: int = 1
) -> list[dict]:
    """Build one raw sales row per week for a series of `daily_units` starting at `first_day`."""
    weeks = itertools.groupby(
        enumerate(daily_units, first_day), lambda entry: (entry[0] - 1) // 7
    )
    return [
        line(week, {f"D_{d}": n for d, n in days}, item, store) for week, days in weeks
    ]


def prices(
    weeks: range, price: str = "2.00", item: str = ITEM, store: str = STORE
) -> list[dict]:
    base_row = _STATIC_LINEAGE | {
        "item_id": item,
        "store_id": store,
        "sell_price": Decimal(price),
    }
    return [base_row | {"wm_yr_wk": fiscal_week(week)} for week in weeks]


def make_delivery(
    batch_id: str, week: int, offset_hours: int, *lines: str, file: str = "a"
) -> list[dict]:
    """Build rows for one batch file, header first, arriving `offset_hours` after the last regular load."""
    file_metadata = {
        "source_file": f"{batch_id}/{file}.csv",
        "batch_id": batch_id,
        "week_idx": week,
        "arrived_at": datetime(2026, 10, 4) + timedelta(hours=offset_hours),
    }
    return [
        file_metadata | {"line_no": line_no, "line": text}
        for line_no, text in enumerate(lines)
    ]


def add_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table's directory."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(COLUMN_TYPES[table])), part_path
    )


def write_folder(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except the calendar, which is generated."""
    tables.setdefault("calendar", calendar())
    for table in COLUMN_TYPES:
        for part_idx in range(files):
            add_file(folder, table, tables.get(table, [])[part_idx::files])
    return str(folder)
