"""Series segmentation by revenue (ABC analysis) and by demand pattern (Syntetos-Boylan)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from shelfcast.domain import SERIES_KEYS
from shelfcast.functions.arrays import filter_positive, total
from shelfcast.functions.binding import evaluate_once
from shelfcast.functions.numbers import ratio, square, sum_or_zero
from shelfcast.operators.history import week_total
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.stockouts import active_units
from shelfcast.session import broadcast_if_small, materialize

# Cumulative revenue cutoffs for classes A and B, in percent.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Syntetos-Boylan cutoffs for average demand interval (ADI) and CV^2 of demand size, scaled by 100.
ADI_THRESHOLD = 132
CV2_THRESHOLD = 49


def compute_series_revenue(series: DataFrame) -> DataFrame:
    """Compute total `revenue` per series. Days without a price contribute nothing."""
    weeks = series.select(
        *SERIES_KEYS, "units", posexplode_outer("prices").alias("week", "price")
    )
    revenue = sum_or_zero(
        week_total("units", "week", missing_as_zero=True) * col("price")
    )
    return weeks.groupBy(*SERIES_KEYS).agg(
        revenue.cast("decimal(38,2)").alias("revenue")
    )


def assign_abc_classes(series_revenues: DataFrame) -> DataFrame:
    """Assign ABC classes by revenue rank. A series crossing a cutoff stays in the higher class."""
    series_revenues = materialize(series_revenues)
    ranked = with_running_totals(
        series_revenues,
        [desc("revenue"), *SERIES_KEYS],
        revenue_rank=lit(1),
        so_far=col("revenue"),
    ).withColumn("overall", series_revenues.agg(F.sum("revenue")).scalar())
    scaled_prior_revenue = 100 * (col("so_far") - col("revenue"))
    total_revenue = col("overall")
    abc_class = (
        when(scaled_prior_revenue < CLASS_A_PERCENT * total_revenue, "A")
        .when(scaled_prior_revenue < CLASS_B_PERCENT * total_revenue, "B")
        .otherwise("C")
    )
    return ranked.select(
        *SERIES_KEYS,
        "revenue",
        "revenue_rank",
        ratio("so_far", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def add_abc_class(series: DataFrame) -> DataFrame:
    """Add `abc_class` to series that have sales and price histories."""
    series = materialize(series)
    classes = assign_abc_classes(compute_series_revenue(series)).select(
        *SERIES_KEYS, "abc_class"
    )
    return series.join(broadcast_if_small(classes), list(SERIES_KEYS))


def add_demand_class(series: DataFrame) -> DataFrame:
    """Add `demand_class` based on active days. It is null for series with no sales on open days.

    `adi` is the average demand interval in days, and `cv2` is the squared coefficient of variation
    of demand size.
    """
    sum_of_squares = aggregate(
        "sales", lit(0.0), lambda acc, units: acc + square(units)
    )
    stats = struct(
        size(active_units()).cast("long").alias("n_days"),
        size("sales").cast("long").alias("n_demands"),
        square(total("sales")).alias("squared_total"),
        sum_of_squares.alias("squares"),
    )
    series_with_stats = (
        series.withColumn("sales", evaluate_once(filter_positive("open_units")))
        .withColumn("sums", evaluate_once(stats))
        .select(*series.columns, "sums.*")
    )
    cv2_numerator = col("n_demands") * col("squares") - col("squared_total")
    is_frequent = 100 * col("n_days") < ADI_THRESHOLD * col("n_demands")
    has_low_variability = 100 * cv2_numerator < CV2_THRESHOLD * col("squared_total")
    demand_class = (
        when(col("n_demands") == 0, None)
        .when(is_frequent & has_low_variability, "smooth")
        .when(is_frequent, "erratic")
        .when(has_low_variability, "intermittent")
        .otherwise("lumpy")
    )
    return series_with_stats.withColumns(
        {
            "adi": ratio("n_days", "n_demands"),
            "cv2": ratio(cv2_numerator, "squared_total"),
            "demand_class": demand_class,
        }
    ).drop("squared_total", "squares")
