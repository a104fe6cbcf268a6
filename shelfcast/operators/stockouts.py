"""Suspected stock-outs: runs of zero sales that are too long for the demand seen before them.

There is no inventory data, so this is the only trace that an empty shelf leaves. Rates and
dispersion come from strictly earlier days, but a run's length is known only once it is over: the
flags are for filtering history and must not be used as model features.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    ln,
    posexplode_outer,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    try_sum,
    when,
)

from shelfcast.domain import SERIES_KEYS
from shelfcast.functions.arrays import collect_dense_array, first_sale_day, mean, total
from shelfcast.functions.binding import evaluate_once, bind_value
from shelfcast.functions.days import day_to_date, date_to_day
from shelfcast.functions.numbers import ratio, square, sum_or_zero
from shelfcast.operators.dispersion import moment_k, population_variance
from shelfcast.operators.history import explode_daily_rows

# The local rate is the mean of this many active days before a run, and needs half of them.
RATE_WINDOW_DAYS = 56
MIN_RATE_DAYS = 28

# The conservative rule: two weeks of silence from a series that sold a unit a day.
CONSERVATIVE_MIN_RUN = 14
CONSERVATIVE_MIN_RATE = 1

# The negative binomial rule: at least a week, and less likely than this by chance.
NB_MIN_RUN = 7
NB_MAX_PROBABILITY = 0.001

# Just under the conservative rate, because earlier fills make the mean inexact.
IMPUTATION_MIN_RATE = 0.999999

RULE_FLAGS = {
    "conservative": "is_suspected_stockout_conservative",
    "nb": "is_suspected_stockout_nb",
}
FLAG_COLUMNS = tuple(RULE_FLAGS.values())

# Where a run lies in its series: the active days before it and in all, and the days that aren't.
RUN_CONTEXT_COLUMNS = ("days_before", "active_days", "skipped")


def active_days(series: DataFrame) -> DataFrame:
    """The open days from each series' first sale on. Other days neither count nor break a run."""
    days = explode_daily_rows(_with_first_sale(series), "first_sale", of="open_units")
    return days.filter("d_num >= first_sale").drop("first_sale")


def active_units() -> Column:
    """The units of a series' active days as an array; null if it never sold."""
    since_first_sale = F.slice(
        "open_units", first_sale_day("open_units"), size("open_units")
    )
    return array_compact(since_first_sale)


def with_demand_stats(active: DataFrame) -> DataFrame:
    """Add counts and sums over all earlier active days, and over the last 56 of them.

    The sum of squares is null from where it outgrows a bigint, as after a barcode typed as units.
    """
    exact = col("units").cast("decimal(19,0)")
    in_order = Window.partitionBy(*SERIES_KEYS).orderBy("d_num")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    lifetime = active.withColumns(
        {
            "days_hist": count("*").over(earlier),
            "units_hist": F.sum("units").over(earlier),
            "units_sq_hist": try_sum(exact * exact).over(earlier).try_cast("long"),
        }
    )
    # A sliding frame is summed anew for every row; two running sums give it in constant time.
    expired = coalesce(lag("units_hist", RATE_WINDOW_DAYS).over(in_order), lit(0))
    return lifetime.withColumns(
        {
            "days_56": least("days_hist", lit(RATE_WINDOW_DAYS)),
            "units_56": col("units_hist") - expired,
        }
    )


def find_zero_runs(series: DataFrame) -> DataFrame:
    """One row per run of active days without sales, with the demand before it and both flags."""
    return _find_gaps_after_sales(series).filter("run_length > 0")


def matches_conservative_rule() -> Column:
    """Whether a run is long and its series was a steady seller. Never null."""
    is_long = col("run_length") >= CONSERVATIVE_MIN_RUN
    return coalesce(is_long & (col("local_rate") >= CONSERVATIVE_MIN_RATE), lit(False))


def matches_nb_rule() -> Column:
    """Whether a run is too unlikely at the local rate and the series' dispersion. Never null."""
    length = col("run_length")
    rate = col("local_rate")
    k = col("nb_k")
    log_zero_chance = coalesce(-k * ln(1 + rate / k), -rate)
    is_unlikely = length * log_zero_chance < math.log(NB_MAX_PROBABILITY)
    return coalesce((length >= NB_MIN_RUN) & is_unlikely, lit(False))


def get_stockout_days(series: DataFrame) -> DataFrame:
    """One row per day of each run that breaks either rule."""
    runs = find_zero_runs(series).filter(" or ".join(FLAG_COLUMNS))
    return _explode_run_days(runs, _run_days()).select(
        *SERIES_KEYS,
        "date",
        *FLAG_COLUMNS,
        "run_start_date",
        "run_end_date",
        "run_length",
        "local_rate",
        "nb_k",
    )


def with_stockouts(series: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add the day array `stockouts`: both flags and the local rate on flagged days, else null."""
    mark = f"struct({', '.join(FLAG_COLUMNS)}, local_rate)"
    marks = (
        flagged.withColumn("d_num", date_to_day(col("date")))
        .groupBy(*SERIES_KEYS)
        .agg(collect_dense_array("d_num - 1", mark).alias("stockouts"))
    )
    return series.join(marks.hint("merge"), list(SERIES_KEYS), "left")


def summarize_stockouts(series: DataFrame) -> DataFrame:
    """Per rule, the days, runs and series that it flags, and their share of all."""

    def of_rule(rule: str) -> Column:
        return struct(
            lit(rule).alias("rule"),
            sum_or_zero(f"{rule}.days").alias("flagged_days"),
            sum_or_zero(f"{rule}.runs").alias("flagged_runs"),
            count_if(col(f"{rule}.runs") > 0).alias("flagged_series"),
            sum_or_zero("active_days").alias("active_days"),
            count("*").alias("n_series"),
        )

    rules = _aggregate_stockouts_by_series(series).agg(
        array(*map(of_rule, RULE_FLAGS)).alias("rules")
    )
    return rules.select(inline_outer("rules")).withColumns(
        {
            "day_share": ratio("flagged_days", "active_days"),
            "series_share": ratio("flagged_series", "n_series"),
        }
    )


def estimate_lost_sales(series: DataFrame) -> DataFrame:
    """Per store and rule, the units lost if demand went on at its local rate in flagged runs.

    It is an upper bound, because delistings and real drops in demand look the same.
    """
    stores = (
        _aggregate_stockouts_by_series(
            series.withColumn("sold_units", total("units")), "sold_units"
        )
        .groupBy("store_id")
        .agg(
            F.sum("sold_units").alias("sold_units"),
            *(sum_or_zero(f"{rule}.lost_units").alias(rule) for rule in RULE_FLAGS),
        )
    )
    return stores.unpivot(
        ["store_id", "sold_units"], list(RULE_FLAGS), "rule", "lost_units"
    ).select(
        "store_id",
        "rule",
        "lost_units",
        "sold_units",
        ratio("lost_units", "sold_units").alias("lost_share"),
    )


def imputed_days(series: DataFrame) -> DataFrame:
    """Fill the runs that break the conservative rule once earlier fills count as sales.

    A stock-out drags down the rate before the next one and can hide it. Each fill depends on
    those before it, so a series' long runs are folded in order; the calendar allows 139 at most.
    """

    def fill(fills: Column, run: Column) -> Column:
        rate_days = least(run["days_before"], lit(RATE_WINDOW_DAYS))

        def add_fill(units: Column, earlier: Column) -> Column:
            since = greatest(earlier["days_before"], run["days_before"] - rate_days)
            shared_days = earlier["days_before"] + earlier["run_length"] - since
            return units + greatest(shared_days, lit(0)) * earlier["local_rate"]

        def decide(rate: Column) -> Column:
            filled = array_append(fills, run.withField("local_rate", rate))
            return when(rate >= IMPUTATION_MIN_RATE, filled).otherwise(fills)

        filled_units = aggregate(fills, lit(0.0), add_fill)
        return bind_value(run["local_rate"] + filled_units / rate_days, decide)

    run = struct("days_before", "run_length", "local_rate", "run_start_date", "days")
    long_runs = (
        find_zero_runs(series)
        .filter(
            (col("run_length") >= CONSERVATIVE_MIN_RUN) & col("local_rate").isNotNull()
        )
        .withColumn("days", _run_days())
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(run)).alias("runs"))
    )
    fills = long_runs.select(
        *SERIES_KEYS, inline(aggregate("runs", F.slice("runs", 1, 0), fill))
    )
    return _explode_run_days(fills, col("days")).select(
        *SERIES_KEYS, "date", "run_start_date", col("local_rate").alias("imputed_units")
    )


def find_open_zero_runs(series: DataFrame) -> DataFrame:
    """The series that have been silent for a week or more of open days at the end of the data."""

    def silent_tail(units: str) -> Column:
        return first_sale_day(reverse(units)) - 1

    days_before = size("active") - col("run_length")
    rate_days = least(days_before, lit(RATE_WINDOW_DAYS))
    rate = mean(F.slice("active", days_before - rate_days + 1, rate_days))
    return (
        series.withColumn("active", evaluate_once(active_units()))
        .withColumn("run_length", evaluate_once(silent_tail("active")))
        .filter(col("run_length") >= NB_MIN_RUN)
        .select(
            *SERIES_KEYS,
            day_to_date(size("open_units") - silent_tail("open_units")).alias(
                "last_sale_date"
            ),
            col("run_length").cast("long").alias("run_length"),
            when(rate_days >= MIN_RATE_DAYS, rate).alias("local_rate"),
        )
        .withColumn("is_suspected_stockout", matches_conservative_rule())
    )


def _with_first_sale(series: DataFrame, *keep: str) -> DataFrame:
    # Free if the series are partitioned so already; otherwise arrays move instead of their days.
    partitioned = series.select(*SERIES_KEYS, *keep, "open_units").repartition(
        *SERIES_KEYS
    )
    return partitioned.withColumn(
        "first_sale", evaluate_once(first_sale_day("open_units"))
    )


def _find_gaps_after_sales(series: DataFrame, *keep: str) -> DataFrame:
    """Each sale with the zeros up to the next one as a run, which may be empty.

    Zeros add nothing to a sum and a run is just the distance between two sales, so only selling
    days enter the window. A series that never sold keeps one row, without a run.
    """
    since_first_sale = "sequence(first_sale, size(open_units))"
    active = f"filter({since_first_sale}, day -> open_units[day - 1] is not null)"
    sales = (
        _with_first_sale(series, *keep)
        .withColumn("active", evaluate_once(expr(active)))
        .withColumn("skipped", expr(f"array_except({since_first_sale}, active)"))
        .select("*", posexplode_outer("active").alias("index", "d_num"))
        .selectExpr(
            *SERIES_KEYS,
            *keep,
            "skipped",
            "index + 1 as days_before",
            "get(open_units, d_num - 1) as units",
            "get(active, index - 1) as previous_day",
            "get(active, index + 1) as next_day",
            "try_element_at(active, -1) as last_day",
            "array_size(active) as active_days",
        )
        .filter("not units <=> 0")
    )
    in_order = Window.partitionBy(*SERIES_KEYS).orderBy("days_before")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    long_ago = in_order.rangeBetween(Window.unboundedPreceding, -RATE_WINDOW_DAYS)
    summed = sales.withColumns(
        {
            "total": F.sum("units").over(so_far),
            "squares": F.sum(square("units")).over(so_far),
            "expired": F.sum("units").over(long_ago),
            "next_sale": lead("days_before").over(in_order),
            "end_day": lead("previous_day").over(in_order),
        }
    )
    moments = [col(name) for name in ("days_before", "total", "squares")]
    rate = f"(total - coalesce(expired, 0)) / least(days_before, {RATE_WINDOW_DAYS})"
    runs = summed.select(
        *SERIES_KEYS,
        day_to_date(col("next_day")).alias("run_start_date"),
        day_to_date(coalesce("end_day", "last_day")).alias("run_end_date"),
        expr(
            "bigint(coalesce(next_sale - 1, active_days) - days_before) as run_length"
        ),
        expr(f"if(days_before >= {MIN_RATE_DAYS}, {rate}, null) as local_rate"),
        expr("total / days_before as hist_mean"),
        population_variance(*moments).alias("hist_var"),
        moment_k(*moments).alias("nb_k"),
        *RUN_CONTEXT_COLUMNS,
        *keep,
    )
    flags = {
        RULE_FLAGS["conservative"]: matches_conservative_rule(),
        RULE_FLAGS["nb"]: matches_nb_rule(),
    }
    return runs.withColumns(flags)


def _run_days() -> Column:
    extent = sequence(
        date_to_day(col("run_start_date")), date_to_day(col("run_end_date"))
    )
    return array_except(extent, "skipped")


def _explode_run_days(runs: DataFrame, days: Column) -> DataFrame:
    return runs.withColumn("d_num", explode(days)).withColumn(
        "date", day_to_date(col("d_num"))
    )


def _aggregate_stockouts_by_series(series: DataFrame, *keep: str) -> DataFrame:
    """Every series with its `active_days` and, per rule, its flagged runs, days and lost units."""

    def of_rule(rule: str) -> Column:
        days = when(col(RULE_FLAGS[rule]), col("run_length"))
        return struct(
            count(days).alias("runs"),
            F.sum(days).alias("days"),
            F.sum(days * col("local_rate")).alias("lost_units"),
        ).alias(rule)

    gaps = _find_gaps_after_sales(series, *keep)
    return gaps.groupBy(*SERIES_KEYS, *keep, "active_days").agg(
        *map(of_rule, RULE_FLAGS)
    )
