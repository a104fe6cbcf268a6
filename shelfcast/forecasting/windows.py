"""Forecast windows: one row per series and `first_day`, with daily values stored as arrays.

Each series row gets an `origins` array of window start days in ascending order. A feature is an
array with one value per origin, computed on that row, and `split_into_windows` explodes features
into columns. A backtest therefore reads each history once, regardless of the number of windows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
)

from shelfcast.domain import (
    HOLDOUT_START,
    HORIZON_START,
    SERIES_KEYS,
    WINDOW_DAYS,
    YEAR_DAYS,
)
from shelfcast.functions.arrays import first_day_where, span
from shelfcast.functions.binding import evaluate_once, bind_value
from shelfcast.functions.codes import has_series_keys
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.calendar import is_snap
from shelfcast.operators.history import explode_daily_rows
from shelfcast.operators.prices import price_on
from shelfcast.session import repartition_by_keys, repartition_scan
from shelfcast.sources.tables import FORECAST_COLUMNS

# Submitted forecasts are exact to three decimal places, and so are their sums and errors.
UNITS_DECIMAL_TYPE = "decimal(18,3)"

MIN_HISTORY_DAYS = 730


def get_last_window_starts(count: int) -> tuple[int, ...]:
    """Return the start days of the last `count` observed windows, ending with the holdout."""
    return tuple(
        HOLDOUT_START - WINDOW_DAYS * offset for offset in reversed(range(count))
    )


def first_open_day() -> Column:
    """Return the series' first open day, or null if it has none."""
    return first_day_where("open_units", lambda units: units.isNotNull())


def add_origins(series: DataFrame, first_days: Sequence[int]) -> DataFrame:
    """Add an `origins` column with the `first_days` that fall after the series' first open day."""
    candidates = lit(sorted(first_days))
    origins = bind_value(
        first_open_day(),
        lambda first_open: F.filter(candidates, lambda day: day > first_open),
    )
    return series.withColumn("origins", evaluate_once(origins))


def map_origins(feature_fn: Callable[[Column], Column]) -> Column:
    """Build a feature array by applying `feature_fn` to each window's start day."""
    return transform("origins", lambda first_day: feature_fn(first_day))


def slice_window(array_col: str = "open_units") -> Column:
    """Build a feature with each window's 28-day slice of a day array (actual sales by default)."""
    return map_origins(lambda first_day: span(array_col, first_day, WINDOW_DAYS))


def split_into_windows(series: DataFrame, *keep: str, **features: Column) -> DataFrame:
    """Explode to one row per series and origin, with `keep`, `first_day` and each feature."""
    aliased_features = [feature.alias(name) for name, feature in features.items()]
    windows = arrays_zip(col("origins").alias("first_day"), *aliased_features)
    return series.select(*SERIES_KEYS, *keep, inline(windows))


def build_submitted_windows(
    submissions: DataFrame, series: DataFrame, *keep: str, **features: Column
) -> DataFrame:
    """Join each model's latest `forecast` per series and window to `actual` and the features."""
    # Windows outside this range contain no observed days and are not the forecast horizon.
    is_in_range = col("first_day").between(2 - WINDOW_DAYS, HORIZON_START)
    valid_submissions = submissions.filter(
        col("model").isNotNull() & has_series_keys() & is_in_range
    )
    latest_values_sql = f"max_by(array({', '.join(FORECAST_COLUMNS)}), submission_id)"
    window_keys = [*SERIES_KEYS, "first_day"]
    latest_forecasts = (
        repartition_scan(valid_submissions, *window_keys)
        .groupBy(*window_keys, "model")
        .agg(
            expr(
                f"cast({latest_values_sql} as array<{UNITS_DECIMAL_TYPE}>) as forecast"
            )
        )
    )
    origins = (
        repartition_scan(valid_submissions, *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(expr("sort_array(collect_set(int(first_day))) as origins"))
    )
    forecast_series = series.join(origins.hint("merge"), list(SERIES_KEYS))
    windows = split_into_windows(
        forecast_series, *keep, actual=slice_window(), **features
    )
    windows = windows.withColumn("first_day", col("first_day").cast("long"))
    return latest_forecasts.join(
        repartition_by_keys(windows, *window_keys).hint("merge"), window_keys
    )


def explode_forecast_actual_pairs(windows: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per day with non-null `forecast` and `actual`, plus its `extra_cols`."""
    days = windows.withColumn("step", explode(sequence(lit(0), lit(WINDOW_DAYS - 1))))
    daily_values = {
        name: expr(f"{name}[step]") for name in ("forecast", "actual", *extra_cols)
    }
    return (
        days.withColumns({"d_num": expr("int(first_day) + step"), **daily_values})
        .filter("forecast is not null and actual is not null")
        .drop("step")
    )


def add_lead_time_blocks(windows: DataFrame, lead_times: Sequence[int]) -> DataFrame:
    """Return one row per window and `lead_days`, with the window split into blocks of that length.

    The `actuals` and `errors` (actual minus forecast) arrays hold each block's total. The error is
    null unless the block is complete, meaning every day has both a forecast and an actual.
    `lead_demand` is the forecast total of the first block.
    """
    forecast_type = windows.schema["forecast"].dataType.elementType.simpleString()

    def block_totals_sql(
        array_col: str, result_type: str, days: int = WINDOW_DAYS
    ) -> str:
        def when_clause_sql(lead_days: int) -> str:
            sum_sql = " + ".join(
                f"{array_col}[start + {step}]" for step in range(lead_days)
            )
            starts_sql = f"sequence(0, {max(days - lead_days, 0)}, {lead_days})"
            return f"when {lead_days} then transform({starts_sql}, start -> cast({sum_sql} as {result_type}))"

        return f"case lead_days {' '.join(map(when_clause_sql, lead_times))} end"

    daily_errors = expr(
        f"zip_with(actual, forecast, (sold, said) -> cast(sold - said as {forecast_type}))"
    )
    return (
        windows.withColumn("misses", evaluate_once(daily_errors))
        .withColumn("lead_days", explode(lit(list(lead_times))))
        .selectExpr(
            "*",
            f"{block_totals_sql('actual', 'bigint')} as actuals",
            f"{block_totals_sql('misses', forecast_type)} as errors",
            f"({block_totals_sql('forecast', forecast_type, days=1)})[0] as lead_demand",
        )
        .drop("actual", "forecast", "misses")
    )


def blocks(windows: DataFrame, lead_times: Sequence[int]) -> DataFrame:
    """Return one row per complete block of `add_lead_time_blocks`, with `actual` and `error`."""
    block_totals = arrays_zip(
        col("actuals").alias("actual"), col("errors").alias("error")
    )
    return (
        add_lead_time_blocks(windows, lead_times)
        .select("*", inline(block_totals))
        .filter("error is not null")
    )


def build_rolling_origins(series: DataFrame, days: DataFrame) -> DataFrame:
    """Return the windows with at least two years of history, and their train and test set sizes."""

    def window_start(day_col: str) -> Column:
        return col(day_col) - pmod(col(day_col) - HOLDOUT_START, lit(WINDOW_DAYS))

    start_days = get_last_window_starts(
        (HOLDOUT_START - 1 - MIN_HISTORY_DAYS) // WINDOW_DAYS + 1
    )
    with_first_open = series.withColumn("first_open", evaluate_once(first_open_day()))
    # Series that open in the same window can be aggregated together, leaving at most a few
    # thousand rows.
    cohorts = (
        explode_daily_rows(with_first_open, "first_open", of="open_units")
        .groupBy(
            window_start("first_open").alias("cohort"),
            window_start("d_num").alias("period"),
        )
        .agg(
            expr("count(*) as n_rows"),
            expr("sum(units) as units"),
            expr("count_if(d_num = first_open) as n_opened"),
        )
        .withColumn("first_day", explode(lit(list(start_days))))
        .filter("cohort < first_day")
    )
    windows = days.filter(col("d_num").isin(*start_days)).selectExpr(
        "d_num as first_day",
        "date as first_date",
        f"date + {WINDOW_DAYS - 1} as last_date",
        f"d_num = {HOLDOUT_START} as is_holdout",
    )
    return (
        windows.join(broadcast(cohorts), "first_day", "left")
        .groupBy(windows.columns)
        .agg(
            sum_or_zero("n_opened").alias("n_series"),
            sum_or_zero(expr("if(period < first_day, n_rows, 0)")).alias("train_rows"),
            sum_or_zero(expr("if(period = first_day, n_rows, 0)")).alias("test_rows"),
            sum_or_zero(expr("if(period = first_day, units, 0)")).alias("test_units"),
        )
    )


def build_horizon_days(series: DataFrame, days: DataFrame) -> DataFrame:
    """Return the 28 horizon days of each priced series, with the features known in advance."""
    year_ago_units = span("units", lit(HORIZON_START - YEAR_DAYS), WINDOW_DAYS)
    horizon_structs = transform(
        year_ago_units,
        lambda units, step: struct(
            (HORIZON_START + step).alias("d_num"),
            price_on(HORIZON_START + step).alias("sell_price"),
            units.alias("units_ly_364"),
        ),
    )
    horizon_days = series.select(
        *SERIES_KEYS, "dept_id", "state_id", inline(horizon_structs)
    )
    return horizon_days.join(broadcast(days), "d_num").select(
        *SERIES_KEYS,
        "d_num",
        "dept_id",
        "state_id",
        "date",
        "wday",
        "event_name_1",
        "event_type_1",
        is_snap().alias("is_snap"),
        "sell_price",
        "units_ly_364",
    )
