"""Tests of column expressions against plain Python reference implementations."""

import csv
import io
import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.domain import CHRISTMAS_DAYS, FIRST_DELIVERY_DUE, LAST_OBSERVED_DAY
from shelfcast.functions import arrays, days
from shelfcast.functions.numbers import digamma
from shelfcast.sources.tables import create_local_df
from tests import made_up
from tests.odd_data import EDGE_CASE_DAY_NAMES


@pytest.fixture
def evaluate(spark):
    def run(expression, schema, rows):
        return [
            row[0]
            for row in create_local_df(spark, rows, schema).select(expression).collect()
        ]

    return run


@pytest.fixture
def dice():
    return random.Random(1)


def random_units(rng, length):
    return [rng.choice([None, 0, 1, 2, 9]) for _ in range(length)]


def test_build_dense_array_pads_gaps_and_keeps_last_non_null_value(evaluate, dice):
    cases, expected = [], []
    for _ in range(200):
        offsets = sorted(3 * dice.randrange(6) for _ in range(dice.randint(1, 8)))
        chunks = [random_units(dice, 3) for _ in offsets]
        merged = [None] * (offsets[-1] + 3)
        for offset, chunk in zip(offsets, chunks):
            for index, value in enumerate(chunk, offset):
                merged[index] = merged[index] if value is None else value
        cases.append((offsets, chunks))
        expected.append(merged)
    dense = arrays.build_dense_array("arrays_zip(offset, values)")
    assert (
        evaluate(dense, "offset array<int>, values array<array<bigint>>", cases)
        == expected
    )


def test_blank_masks_early_and_closed_days_and_preserves_positions(evaluate, dice):
    cases = [
        (
            random_units(dice, dice.randrange(12)),
            dice.randint(1, 14),
            dice.sample(range(-1, 15), 4),
        )
        for _ in range(200)
    ]
    masked = arrays.span(arrays.blank("units", "first", "shut"), lit(1), 15)
    expected = [
        [
            (
                units[d - 1]
                if first_day <= d <= len(units) and d not in closed_days
                else None
            )
            for d in range(1, 16)
        ]
        for units, first_day, closed_days in cases
    ]
    assert (
        evaluate(masked, "units array<bigint>, first int, shut array<int>", cases)
        == expected
    )


def test_aggregate_before_days_includes_exactly_the_preceding_values(evaluate, dice):
    cases = [
        (random_units(dice, 10), sorted(dice.sample(range(-3, 15), n % 5)))
        for n in range(100)
    ]
    sums = arrays.aggregate_before_days(
        "units", "days", lit(0).cast("long"), lambda acc, x: acc + coalesce(x, lit(0))
    )
    expected = [
        [sum(filter(None, units[: max(d - 1, 0)])) for d in cutoffs]
        for units, cutoffs in cases
    ]
    assert evaluate(sums, "units array<bigint>, days array<int>", cases) == expected


def test_median_averages_two_middle_values(evaluate):
    cases = [[5], [4, 1], [3, 9, 1], [1, 1, 2, 100]]
    actual = evaluate(
        arrays.median("units"), "units array<bigint>", [(c,) for c in [*cases, []]]
    )
    assert actual == [*map(statistics.median, cases), None]


@pytest.mark.parametrize("percent", [90, 95, 98])
def test_percentile_rank_has_no_floating_point_error(evaluate, percent):
    sizes = range(1, 201)
    percentile = arrays.percentile_of_sorted("values", lit(percent))
    actual = evaluate(
        percentile, "values array<int>", [(list(range(1, n + 1)),) for n in sizes]
    )
    assert actual == [-(-n * percent // 100) for n in sizes]


def test_is_observed_day_column_requires_exact_match(evaluate):
    names = (
        [f"{letter}_{n}" for letter in "dDe" for n in range(2100)]
        + EDGE_CASE_DAY_NAMES
        + ["d_5\x7f"]
    )
    valid_names = {
        f"{letter}_{n}" for letter in "dD" for n in range(1, LAST_OBSERVED_DAY + 1)
    }
    is_observed = days.is_observed_day_column(col("name"))
    actual = evaluate(is_observed, "name string", [(name,) for name in names])
    assert actual == [name in valid_names for name in names]


def test_christmas_days_match_calendar():
    calendar_days = [
        row["d"] for row in made_up.calendar() if row.get("event_name_1") == "Christmas"
    ]
    assert calendar_days == [
        f"d_{day}" for day in CHRISTMAS_DAYS if day <= LAST_OBSERVED_DAY
    ]


def test_due_week_changes_at_midnight_on_saturday(evaluate):
    microsecond = timedelta(microseconds=1)
    week = timedelta(weeks=1)
    timestamps = [
        FIRST_DELIVERY_DUE + offset
        for offset in (-9 * week, -microsecond, 0 * week, week - microsecond, week)
    ]
    rows = [(ts,) for ts in [*timestamps, datetime(2030, 1, 1)]]
    assert evaluate(days.latest_due_week(col("at")), "at timestamp_ntz", rows) == [
        -1,
        -1,
        0,
        0,
        1,
        277,
    ]


def test_digamma_matches_known_values(evaluate):
    euler_gamma = 0.5772156649015329
    harmonic = sum(1 / n for n in range(1, 1000))
    expected = {
        0.5: -euler_gamma - 2 * math.log(2),
        1.0: -euler_gamma,
        1000.0: harmonic - euler_gamma,
    }
    actual = evaluate(digamma(col("x")), "x double", [(x,) for x in expected])
    assert actual == pytest.approx(list(expected.values()), abs=1e-10)
