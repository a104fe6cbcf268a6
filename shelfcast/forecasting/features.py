"""Demand model features, built from the sales before each window and its planned prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lag,
    lit,
    ln,
    sequence,
    transform,
    when,
)

from shelfcast.domain import SERIES_KEYS, WINDOW_DAYS, YEAR_DAYS
from shelfcast.forecasting.windows import (
    split_into_windows,
    first_open_day,
    map_origins,
    slice_window,
)
from shelfcast.functions.arrays import count_non_null, mean, median, total
from shelfcast.functions.binding import evaluate_once, bind_value
from shelfcast.functions.numbers import ratio
from shelfcast.operators.prices import price_on

WINDOWS_PER_YEAR = YEAR_DAYS // WINDOW_DAYS

# Elements of the `levels` array, all in units per day.
LEVEL_FEATURES = (
    "last_week",
    "last_window",
    "last_2_windows",
    "last_4_windows",
    "last_year",
    "year_ago",
    "price_response",
)

# Recent sales predict demand differently for new series and active ones that just stopped selling.
REGIMES = NEW, SILENT, STEADY = "new", "silent", "steady"
NEW_SERIES_DAYS = 4 * WINDOW_DAYS
ACTIVE_SALES_RATE = 0.5

# A price that deviates from the window's median by at least this fraction is a cut or a rise.
PRICE_MOVES = CUT, USUAL, RISE = range(3)
PRICE_CHANGE_THRESHOLD = 0.05

# Log scale. A price that halves or doubles is far more often a data error than a real change.
MAX_PRICE_CHANGE = 0.6

# Windows whose mean and levels differ by more than this factor are progressively downweighted.
# Otherwise one outlier, such as a barcode entered as units, would dominate the fit for all series.
MAX_PLAUSIBLE_SPREAD = 100


def build_feature_windows(
    series_df: DataFrame, last_origin: int, *keep: str
) -> DataFrame:
    """Build features for each series' consecutive, non-overlapping windows up to `last_origin`.

    Only windows with at least one earlier open day are returned. `regime`, `levels` and the daily
    `price_moves` are known before the window starts. The training target is `actual`, which sums
    to `units` over `days` open days.
    """
    passthrough_cols = ("state_id", "cat_id", *keep)
    regime = (
        when(col("days_known") < NEW_SERIES_DAYS, NEW)
        .when((col("last_week") == 0) & (col("last_year") >= ACTIVE_SALES_RATE), SILENT)
        .otherwise(STEADY)
    )
    return _add_level_features(
        _build_all_windows(series_df, last_origin, passthrough_cols)
    ).select(
        *SERIES_KEYS,
        *passthrough_cols,
        "first_day",
        "actual",
        "units",
        "days",
        regime.alias("regime"),
        array(*LEVEL_FEATURES).alias("levels"),
        transform("day_prices", _classify_price_change).alias("price_moves"),
        _reliability_weight().alias("trust"),
        # The variance of counts grows with their mean, so use inverse-variance weighting.
        expr("days / (0.25 + last_year)").alias("precision"),
    )


def _build_all_windows(
    series_df: DataFrame, last_origin: int, keep: tuple[str, ...]
) -> DataFrame:
    def get_daily_prices(first_day: Column) -> Column:
        days = sequence(first_day, first_day + (WINDOW_DAYS - 1))
        return transform(days, lambda day: price_on(day).cast("double"))

    def build_origins(first_open: Column) -> Column:
        earliest_origin = last_origin % WINDOW_DAYS - WINDOW_DAYS
        origins = sequence(lit(earliest_origin), lit(last_origin), lit(WINDOW_DAYS))
        return F.filter(origins, lambda origin: origin + WINDOW_DAYS > first_open)

    series_df = series_df.withColumn(
        "origins", evaluate_once(bind_value(first_open_day(), build_origins))
    )
    windows_df = split_into_windows(
        series_df,
        *keep,
        actual=slice_window(),
        day_prices=map_origins(get_daily_prices),
    )
    return windows_df.withColumns(
        {
            "units": total("actual"),
            "days": count_non_null("actual"),
            "final_week": mean(F.slice("actual", -7, 7)),
            "usual_price": median(array_compact("day_prices")),
        }
    )


def _add_level_features(windows_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*SERIES_KEYS).orderBy("first_day")

    def trailing_sum(column: str, frame_start: int) -> Column:
        return F.sum(column).over(window_spec.rowsBetween(frame_start, -1))

    def trailing_mean(frame_start: int) -> Column:
        return ratio(
            trailing_sum("units", frame_start), trailing_sum("days", frame_start)
        )

    lagged_df = windows_df.withColumns(
        {
            "days_known": trailing_sum("days", Window.unboundedPreceding),
            "last_week": lag("final_week").over(window_spec),
            "last_window": trailing_mean(-1),
            "last_2_windows": trailing_mean(-2),
            "last_4_windows": trailing_mean(-4),
            "last_year": trailing_mean(-WINDOWS_PER_YEAR),
            "lifetime": trailing_mean(Window.unboundedPreceding),
            "year_ago": lag(ratio("units", "days"), WINDOWS_PER_YEAR).over(window_spec),
            "price_change": ln(
                ratio("usual_price", lag("usual_price").over(window_spec))
            ),
        }
    )
    # If a lookback period has no open days, fall back to the mean of the next longer period.
    mean_cols = [
        *(level for level in LEVEL_FEATURES if level.startswith("last_")),
        "lifetime",
    ]
    valid_price_change = expr(
        f"if(abs(price_change) < {MAX_PRICE_CHANGE}, price_change, 0)"
    )
    return (
        lagged_df.filter("days_known > 0")
        .withColumns(
            {name: coalesce(*mean_cols[index:]) for index, name in enumerate(mean_cols)}
        )
        .withColumn("year_ago", coalesce("year_ago", "last_year"))
        .withColumn("price_response", col("last_4_windows") * valid_price_change)
    )


def _reliability_weight() -> Column:
    means_sql = "try_divide(units, days), last_week, last_window, last_year, year_ago"
    plausibility_sql = f"{MAX_PLAUSIBLE_SPREAD} * (1 + least({means_sql})) / (1 + greatest({means_sql}))"
    return expr(f"pow(least({plausibility_sql}, 1), 3)")


def _classify_price_change(price: Column) -> Column:
    change = price / col("usual_price") - 1
    return (
        when(change <= -PRICE_CHANGE_THRESHOLD, CUT)
        .when(change >= PRICE_CHANGE_THRESHOLD, RISE)
        .otherwise(USUAL)
    )
