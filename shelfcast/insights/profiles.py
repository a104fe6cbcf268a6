"""History coverage and summary statistics for each series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from shelfcast.domain import LAST_OBSERVED_DAY, SERIES_KEYS
from shelfcast.functions.arrays import first_sale_day
from shelfcast.functions.binding import evaluate_once
from shelfcast.functions.days import day_to_date, day_to_week
from shelfcast.functions.numbers import ratio
from shelfcast.operators.history import explode_daily_rows
from shelfcast.operators.spikes import with_typical_sale


def profile_series(series: DataFrame) -> DataFrame:
    """Compute summary statistics for each series.

    Includes observed, missing and zero-sales day counts; total, maximum and median non-zero units;
    and the first and last sale dates.
    """
    total_days = explode_daily_rows(series).agg(count_distinct("d_num")).scalar()
    sale_day = when(col("units") > 0, col("d_num"))
    profiles = (
        explode_daily_rows(with_typical_sale(series), "median_nonzero")
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_days"),
            count_if(col("units") == 0).alias("zero_days"),
            F.sum("units").alias("total_units"),
            F.max("units").alias("max_units"),
            F.max("median_nonzero").alias("median_nonzero"),
            day_to_date(F.min(sale_day)).alias("first_sale_date"),
            day_to_date(F.max(sale_day)).alias("last_sale_date"),
        )
    )
    leading_cols = profiles.columns[:3]
    trailing_cols = profiles.columns[3:]
    return profiles.select(
        *leading_cols,
        (total_days - col("n_days")).alias("missing_days"),
        *trailing_cols
    )


def compute_coverage(series: DataFrame) -> DataFrame:
    """Count, per department, series with a year of sales and those priced before any sale."""
    first_sale = col("first_sale")
    one_year_count = count_if(LAST_OBSERVED_DAY - first_sale + 1 >= 365)
    return (
        series.withColumn("first_sale", evaluate_once(first_sale_day("units")))
        .groupBy("dept_id")
        .agg(
            count("*").alias("n_series"),
            count(first_sale).alias("n_sold"),
            one_year_count.alias("n_one_year"),
            ratio(one_year_count, count("*")).alias("one_year_share"),
            count_if(col("launch_week") < day_to_week(first_sale)).alias(
                "n_priced_first"
            ),
        )
    )
