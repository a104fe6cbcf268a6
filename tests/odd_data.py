"""Synthetic test data for a small retail chain, with deliberately corrupted tables."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from shelfcast.domain import ID_COLUMNS, LAST_OBSERVED_DAY
from shelfcast.sources.tables import FORECAST_COLUMNS
from tests import made_up
from tests.made_up import ITEM, STORE, make_delivery, line

# Item, store, mean daily units, launch week (None: never priced), first and last delivered day.
SERIES_SPECS = [
    (ITEM, STORE, 2.0, 0, 1, LAST_OBSERVED_DAY),
    ("FOODS_1_002", STORE, 40.0, 3, 1, LAST_OBSERVED_DAY),
    ("FOODS_22_003", "TX_10", 0.2, 47, 1, LAST_OBSERVED_DAY),
    ("HOBBIES_1_001", "TX_10", 1.1, 200, 1300, LAST_OBSERVED_DAY),
    ("HOBBIES_1_001", "WI_3", 3.0, 270, 1850, LAST_OBSERVED_DAY),
    ("HOBBIES_1_002", "WI_3", 3.0, 275, 1900, LAST_OBSERVED_DAY),
    ("HOUSEHOLD_2_007", "WI_3", 0.0, 230, 1600, LAST_OBSERVED_DAY),
    ("HOUSEHOLD_2_007", STORE, 1.0, None, 1700, LAST_OBSERVED_DAY),
    ("HOUSEHOLD_2_008", STORE, 1.5, 10, 50, 400),
    ("HOUSEHOLD_2_009", "TX_11", 0.0, 280, 1800, 1900),
]

# Day-like column names that are malformed or fall outside the observed range.
EDGE_CASE_DAY_NAMES = [
    *(
        "D_TOTAL",
        "d_12_adj",
        "d_1_2",
        "d_",
        "d_5 ",
        " d_5",
        "d_5\n",
        "d_+5",
        "d_5.0",
        "d_５",
    ),
    *(
        "d_1,d_2",
        "d_007",
        "D_0",
        "d_1942",
        "d_1970",
        "d_10000",
        "d_99999999999999999999",
        "",
        None,
    ),
]

EDGE_CASE_CODES = [
    {"item_id": None},
    {"store_id": None},
    {"item_id": None, "store_id": None, "id": None},
    {"dept_id": None},
    {"cat_id": None},
    {"state_id": None},
    {"state_id": "TX"},
    {"state_id": "NY"},
    {"dept_id": "FOODS_2"},
    {"dept_id": "Éclairs"},
    {"cat_id": "HOBBIES"},
    {"item_id": ITEM.lower()},
    {"item_id": f"{ITEM}1"},
    {"store_id": f"{STORE}\n"},
    {"store_id": ""},
    {"id": "something else"},
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    return {
        "sales_raw": sales,
        "calendar": _generate_calendar(),
        "sell_prices": _generate_prices(rng),
        "store_closures": _generate_closures(),
        "load_log": _generate_load_log(rng, sales),
        "earlier_release": _generate_earlier_release(rng),
        "submitted_forecasts": _generate_forecasts(rng),
        "delivery_lines": _generate_deliveries(),
    }


def _generate_demand(rng: random.Random, mean: float, num_days: int) -> list:
    units = []
    while len(units) < num_days:
        units += [
            int(rng.expovariate(1) * mean + 0.5) for _ in range(rng.randint(3, 90))
        ]
        units += rng.choice([[0] * rng.randint(5, 40), [None], [-2], [int(60 * mean)]])
    return units[:num_days]


def _generate_sales(rng: random.Random) -> list[dict]:
    rows = []
    for item, store, mean, _, first_day, last_day in SERIES_SPECS:
        rows += made_up.make_sales_history(
            _generate_demand(rng, mean, last_day - first_day + 1),
            item,
            store,
            first_day,
        )
    for row in rng.sample(rows, 150):
        cells = {
            cell["name"].lower(): rng.choice([None, -1, 0, 5])
            for cell in row["cells"][::-1]
        }
        week = row["week_idx"]
        source_file = f"week_{week}{rng.choice(['', '-', '_b'])}.csv"
        rows.append(
            line(week, cells, row["item_id"], row["store_id"], _source_file=source_file)
        )
    rows += [line(30, {"D_211": n, "D_212": 1}) for n in range(200)]
    rows += [
        line(1, {f"d_{day}": 9 for day in range(1, 1960, 45)}),
        line(276, {"D_3": 77}),
    ]
    rows += [
        line(2, dict.fromkeys(EDGE_CASE_DAY_NAMES, 4)),
        line(3, {}),
        line(3, {}) | {"cells": [None]},
    ]
    rows += [
        line(277, {"D_1942": 1}, "FOODS_9_999", "CA_9"),
        line(5, {"D_36": -1}, "FOODS_9_998"),
    ]
    rows += [
        line(4, {"D_29": 3, "d_1950": 0}, **codes)
        for codes in EDGE_CASE_CODES
        for _ in range(2)
    ]
    for _ in range(60):
        codes = rng.choice(EDGE_CASE_CODES) | rng.choice(EDGE_CASE_CODES)
        days = rng.sample(
            ["D_29", "d_30", "d_39", "D_1950", "d_029", "d_1970", "d_1980"], 3
        )
        rows.append(
            line(4, {day: rng.choice([None, -1, 0, 2]) for day in days}, **codes)
        )
    rows += [line(4, {"d_1970": 1}, state_id="OR")]
    loaded_at_by_week = {0: datetime(2021, 6, 11, 23, 59, 59, 500)}
    loaded_at_by_week |= dict.fromkeys((6, 7), datetime(2022, 1, 1))
    for row in rows:
        row["_loaded_at"] = loaded_at_by_week.get(row["week_idx"], row["_loaded_at"])
        if row["week_idx"] == 100:
            row["cells"] = [{"name": "D_701", "units": None}]
    rows = [row for row in rows if row["week_idx"] != 143]
    rng.shuffle(rows)
    return rows


def _generate_calendar() -> list[dict]:
    rows = made_up.calendar()
    rows[1700] |= {
        "event_name_2": "CupFinal",
        "event_type_2": "sporting",
        "weekday": None,
    }
    rows[1701] |= {
        "event_name_1": "Fair",
        "event_name_2": "Fair",
        "snap_tx": 2,
        "weekday": "sat",
    }
    rows[1950] |= {"event_name_1": "Fair", "event_type_1": "Other", "snap_ca": -1}
    rows[5] |= {"event_type_1": "National"}
    return rows


def _generate_prices(rng: random.Random) -> list[dict]:
    rows = made_up.prices(range(20), item="FOODS_5_555")
    for item, store, _, launch_week, _, _ in SERIES_SPECS:
        for week in range(282 if launch_week is None else launch_week, 282):
            typical_price = rng.choice(["2.00", "2.00", "2.00", "1.90", "1.91", "2.13"])
            outlier_price = rng.choice(
                ["0.01", "0.40", "0.39", "10.00", "10.01", "0", "-1"]
            )
            price = (
                typical_price
                if week == launch_week or rng.random() < 0.93
                else outlier_price
            )
            rows += made_up.prices(range(week, week + 1), price, item, store)
    overrides = [
        {},
        {"sell_price": None},
        {"sell_price": Decimal("2.57")},
        {"item_id": None},
    ]
    overrides += [{"store_id": None}, {"store_id": " ca_1"}]
    overrides += [
        {"wm_yr_wk": week} for week in (None, 11100, 11154, 11153, 1101, -11101, 211101)
    ]
    rows += [row | override for override in overrides for row in rng.sample(rows, 4)]
    # Add duplicate prices with the same malformed keys and week as the corrupted sales rows.
    return rows + [
        row | codes
        for codes in EDGE_CASE_CODES
        for row in made_up.prices(range(4, 5)) * 2
    ]


def _generate_closures() -> list[dict]:
    store_days = [
        (STORE, 1),
        (STORE, 22),
        (STORE, 331),
        (STORE, 332),
        (STORE, 1920),
        (STORE, 1920),
    ]
    store_days += [
        ("TX_10", LAST_OBSERVED_DAY),
        ("TX_10", 1850),
        ("WI_3", 1950),
        ("WI_3", -5),
        ("ca_1", 600),
    ]
    store_days += [(None, 29), ("", 29), (STORE, 30)] * 2
    rows = [
        {"store_id": store, "date": made_up.date_of(day)} for store, day in store_days
    ]
    return [
        *rows,
        {"store_id": STORE},
        {"store_id": STORE},
        {"date": made_up.date_of(700)},
    ]


def _generate_load_log(rng: random.Random, sales: list[dict]) -> list[dict]:
    lines_by_file = {}
    for row in sales:
        lines_by_file.setdefault(row["_source_file"], []).append(row)
    rows = [
        {
            "batch_id": lines[0]["_batch_id"],
            "flow_id": "weekly_load",
            "week_idx": lines[0]["week_idx"],
            "rows_loaded": len(lines),
            "status": "SUCCESS",
            "table_name": "SALES_RAW",
            "loaded_at": lines[0]["_loaded_at"],
            "source_file": source_file,
        }
        for source_file, lines in lines_by_file.items()
        if rng.random() < 0.95
    ]
    later_load_time = datetime(2026, 11, 1)
    overrides = [{}, {"rows_loaded": 1}, {"source_file": None}, {"flow_id": "manual"}]
    overrides += [
        {"batch_id": "zzz"},
        {"batch_id": "aaa"},
        {"loaded_at": later_load_time},
    ]
    overrides += [{"status": "FAILED"}, {"table_name": "CALENDAR"}]
    overrides += [
        {"status": "FAILED", "loaded_at": later_load_time},
        {"status": "success", "loaded_at": later_load_time},
    ]
    overrides += [{"week_idx": None}, {"week_idx": 400, "status": "FAILED"}]
    return rows + [
        row | override for override in overrides for row in rng.sample(rows, 3)
    ]


def _generate_earlier_release(rng: random.Random) -> list[dict]:
    rows = [
        made_up.codes(item, store) | {"units": _generate_demand(rng, mean, length)}
        for item, store, mean, *_ in SERIES_SPECS[:4]
        for length in (40, rng.choice([1913, 1930]))
    ]
    unknown_codes = made_up.codes("FOODS_8_888")
    return (
        rows
        + [unknown_codes | {"units": units} for units in (None, [], [None, 0])]
        + [{"units": [1]}]
    )


def _generate_forecasts(rng: random.Random) -> list[dict]:
    def sample_forecast(mean: float) -> Decimal | None:
        thousandths = rng.choice([int(rng.gauss(mean, 0.5) * 1000), 1000 * int(mean)])
        return Decimal(thousandths) / 1000 if rng.random() < 0.99 else None

    first_days = [
        *range(1606, 1943, 28),
        1914,
        1914,
        1900,
        1930,
        320,
        -3,
        1950,
        10**12,
        None,
    ]
    series_means = [(item, store, mean) for item, store, mean, *_ in SERIES_SPECS] + [
        (ITEM, None, 1.0)
    ]
    rows = [
        {"model": model, "first_day": first_day, "item_id": item, "store_id": store}
        | {column: sample_forecast(mean) for column in FORECAST_COLUMNS}
        for model in ("planner", "mean28", None)
        for first_day in first_days
        for item, store, mean in series_means
        if rng.random() < 0.9
    ]
    rng.shuffle(rows)
    rows += [row | {"model": "copycat"} for row in rows if row["model"] == "planner"]
    base_time = datetime(2026, 1, 1)
    return [
        row
        | {
            "submission_id": submission_id,
            "submitted_at": base_time - timedelta(minutes=submission_id),
        }
        for submission_id, row in enumerate(rows)
    ]


def _generate_deliveries() -> list[dict]:
    id_header = ",".join(ID_COLUMNS)
    id_values = ",".join(made_up.codes().values())
    return [
        *make_delivery(
            "gap",
            143,
            1,
            f"{id_header},d_1002,d_1003",
            *[f"{id_values},1,2"] * 2,
            id_values,
            "",
        ),
        *make_delivery(
            "gap",
            143,
            1,
            f'"D_1004","A, ""b""",{id_header.upper()}, d_1005',
            f'"-3","x, ""y"" \\",{id_values},oops,surplus',
            f'"",{"z" * 20000},{id_values},',
            f'007,"{",." * 20000}",, padded ,"",,,,',
            file="b",
        ),
        *make_delivery("first", 10, 2, f"{id_header},d_71", f"{id_values},11"),
        *make_delivery("tie_a", 10, 3, f"{id_header},d_71", f"{id_values},12"),
        *make_delivery("tie_b", 10, 3, f"d_72,{id_header},d_71", f"0,{id_values},13"),
        *make_delivery(
            "decimal", 10, 4, f"{id_header},d_71", f"{id_values},1", f"{id_values},1.0"
        ),
        *make_delivery("plus", 11, 4, f"{id_header},d_78", f"{id_values},+1"),
        *make_delivery("space", 12, 4, f"{id_header},d_85", f"{id_values}, 1"),
        *make_delivery(
            "overflow", 13, 4, f"{id_header},d_92", f"{id_values},9223372036854775808"
        ),
        *make_delivery("old", 14, -9000, f"{id_header},d_99", f"{id_values},14"),
        *make_delivery("blank", 15, 5, f"{id_header},d_106", f"{id_values},"),
        *make_delivery("no_codes", 277, 6, "d_1941,d_1940,d_1942", "1,2,3"),
        *make_delivery("early", -1, 7, f"{id_header},d_0", f"{id_values},x"),
        *make_delivery("late", 278, 7, id_header),
    ]
