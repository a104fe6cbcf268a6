"""Sales aggregations by hierarchy level and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_format,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfcast.domain import LAST_OBSERVED_WEEK, SERIES_KEYS
from shelfcast.functions.days import day_to_date
from shelfcast.functions.numbers import ratio, sum_or_zero
from shelfcast.operators.history import (
    repartition_by_store,
    explode_daily_rows,
    week_total,
)

ALL = "ALL"
HIERARCHY_LEVELS = {
    "state": "state_id",
    "store": "store_id",
    "category": "cat_id",
    "department": "dept_id",
}

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def aggregate_store_days(daily_sales: DataFrame) -> DataFrame:
    """Aggregate `units` sold and the number of reporting series (`n_series`) per store and date."""
    return (
        daily_sales.groupBy("store_id", "d_num")
        .agg(F.sum("units").alias("units"), count("*").alias("n_series"))
        .select(
            "store_id", day_to_date(col("d_num")).alias("date"), "units", "n_series"
        )
    )


def aggregate_weekly_hierarchy(series: DataFrame, fiscal_weeks: DataFrame) -> DataFrame:
    """Aggregate units, revenue and selling series per fiscal week, chain-wide and at each level."""
    measures = ("units", "revenue", "selling_series")
    # Store and department determine every level, so pre-aggregate and roll up that small table.
    store_dept_totals = (
        series.withColumn("week", explode(sequence(lit(0), lit(LAST_OBSERVED_WEEK))))
        .withColumn("units", week_total("units", "week", missing_as_zero=True))
        .filter("units is not null")
        .groupBy("week", *HIERARCHY_LEVELS.values())
        .agg(
            F.sum("units").alias("units"),
            sum_or_zero(col("units") * get("prices", "week")).alias("revenue"),
            count_if(col("units") > 0).alias("selling_series"),
        )
    )
    grouping_sets = [
        ["week"],
        *(["week", column] for column in HIERARCHY_LEVELS.values()),
    ]
    level_labels = [
        when(col(column).isNotNull(), level)
        for level, column in HIERARCHY_LEVELS.items()
    ]
    return (
        store_dept_totals.groupingSets(
            grouping_sets, "week", *HIERARCHY_LEVELS.values()
        )
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .join(broadcast(fiscal_weeks), "week")
        .select(
            coalesce(*level_labels, lit("total")).alias("level"),
            coalesce(*HIERARCHY_LEVELS.values(), lit(ALL)).alias("member"),
            "wm_yr_wk",
            *measures,
        )
    )


def compute_yoy_growth(series: DataFrame, days: DataFrame) -> DataFrame:
    """Compute year-over-year growth in mean daily units, per store and for ALL."""
    # Grouping sets produce store-date totals and series-year totals in a single pass.
    subtotals = (
        explode_daily_rows(repartition_by_store(series))
        .join(broadcast(days.select("d_num", "year")), "d_num")
        .groupingSets(
            [["store_id", "year", "d_num"], ["store_id", "year", "item_id"]],
            *("store_id", "year", "d_num", "item_id"),
        )
        .agg(F.sum("units").alias("units"))
    )
    yearly_totals = (
        subtotals.withColumn("store_id", _explode_with_total("store_id"))
        .groupBy("store_id", "year")
        .agg(
            size(collect_set("d_num")).cast("long").alias("n_days"),
            expr("sum(units) filter (where d_num is not null) as units"),
            expr("count_if(item_id is not null and units > 0) as active_series"),
        )
        .withColumn("daily_mean", ratio("units", "n_days"))
    )
    previous_year_window = (
        Window.partitionBy("store_id").orderBy("year").rangeBetween(-1, -1)
    )
    growth_factor = ratio("daily_mean", F.max("daily_mean").over(previous_year_window))
    return yearly_totals.withColumn("growth_factor", growth_factor)


def active_series(series: DataFrame, days: DataFrame) -> DataFrame:
    """Estimate the number of series with sales in each month and year, per state and for ALL.

    Builds one HyperLogLog sketch per month and state, then merges them for yearly and chain totals.
    """
    months = days.select("d_num", date_format("date", "yyyy-MM").alias("month"))
    sketches = (
        explode_daily_rows(series, "state_id")
        .filter("units > 0")
        .join(broadcast(months), "d_num")
        .groupBy("month", "state_id")
        .agg(hll_sketch_agg(xxhash64(*SERIES_KEYS), HLL_PRECISION_BITS).alias("sketch"))
    )
    return (
        sketches.withColumn("period", explode(array("month", left("month", lit(4)))))
        .withColumn("state_id", _explode_with_total("state_id"))
        .groupBy("period", "state_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_series"))
    )


def _explode_with_total(column: str) -> Column:
    return explode(array(column, lit(ALL)))
