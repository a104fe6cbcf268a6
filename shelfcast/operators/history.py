"""Sales history as one row per series with a daily array. Most jobs start from here.

Sales are processed as whole weeks rather than single days: deduplicated first, then collected per
series. Prices and closures are joined once per series, and `explode_daily_rows` expands to days
only where needed. Daily rows stay partitioned by series, so windows and aggregations over them
need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    posexplode,
)

from shelfcast.domain import CHRISTMAS_DAYS, LAST_OBSERVED_DAY, SERIES_KEYS
from shelfcast.functions.arrays import blank, build_dense_array
from shelfcast.functions.binding import evaluate_once
from shelfcast.functions.codes import derive_parent_ids
from shelfcast.functions.days import date_to_day
from shelfcast.session import (
    estimate_num_partitions,
    enable_skew_split,
    repartition_by_keys,
)


def histories(weeks_df: DataFrame, *lineage_fields: str) -> DataFrame:
    """Build each series' parent ids and daily `units` array, using the latest loaded line per day.

    The input must come from `deduplicate_line_weeks`, which bounds the rows per series. Each field
    of `line` named in `lineage_fields` also becomes an array, which `lineage_field_on` reads to
    find the source of a day's units. It has one element per `trace_step` days: 7, or 1 if several
    lines share a week.
    """
    series_df = (
        repartition_by_keys(weeks_df, *SERIES_KEYS)
        .selectExpr(
            *SERIES_KEYS, "struct(7 * week as offset, line, units as values) as piece"
        )
        # The aggregation sorts by these keys, and `deduplicate_line_weeks` already leaves its rows
        # ordered by the same hash.
        .groupBy(F.hash(*SERIES_KEYS).alias("lead"), *SERIES_KEYS)
        .agg(expr("sort_array(collect_list(piece)) as weeks"))
        .withColumn("units", evaluate_once(build_dense_array("weeks")))
    )
    history_df = (
        _with_lineage(series_df, lineage_fields) if lineage_fields else series_df
    )
    return history_df.drop("lead", "weeks").withColumns(derive_parent_ids())


def lineage_field_on(field: str, day: Column) -> Column:
    """Return a lineage field of the source line for a day with non-null units."""
    return get(field, ((day - 1) / col("trace_step")).cast("int"))


def with_closures(series_df: DataFrame, closures_df: DataFrame) -> DataFrame:
    """Add `closed_days`, the observed days on which the series' store is listed as closed."""
    closed_days_df = closures_df.select(
        "store_id", date_to_day(col("date")).alias("day")
    )
    store_closures_df = (
        closed_days_df.filter(col("day").between(1, LAST_OBSERVED_DAY))
        .groupBy("store_id")
        .agg(collect_set("day").alias("closed_days"))
    )
    joined_df = series_df.join(enable_skew_split(store_closures_df), "store_id", "left")
    return joined_df.withColumn("closed_days", coalesce("closed_days", array()))


def is_pre_launch(day: Column) -> Column:
    """Return whether a day precedes the series' first priced week, or the series has no prices."""
    return coalesce(day <= 7 * col("launch_week"), lit(True))


def is_store_closed(day: Column) -> Column:
    """Return whether the series' store is listed as closed on a day."""
    return array_contains("closed_days", day)


def with_open_units(series_df: DataFrame) -> DataFrame:
    """Add `open_units`: `units` with nulls on days when zero sales don't reflect demand.

    Those are the days before launch, 25 December and listed closures.
    """
    first_day_sql = "(coalesce(7 * launch_week, size(units)) + 1)"
    closed_days_sql = f"array_union(closed_days, array{CHRISTMAS_DAYS})"
    return series_df.withColumn(
        "open_units", evaluate_once(blank("units", first_day_sql, closed_days_sql))
    )


def repartition_by_store(series_df: DataFrame) -> DataFrame:
    """Colocate series by store, splitting large stores across several partitions.

    Totals per store and day then benefit from map-side aggregation after the explode. If
    partitioned by series, every task would hold and shuffle daily totals for nearly every store.
    """
    return series_df.hint("rebalance", estimate_num_partitions(series_df), "store_id")


def explode_daily_rows(
    series_df: DataFrame, *extra_cols: str, of: str = "units"
) -> DataFrame:
    """Explode the daily array `of` into one row per non-null day.

    Returns the series keys, `extra_cols`, `d_num` and `units`.
    """
    exploded_df = series_df.select(
        *SERIES_KEYS, *extra_cols, posexplode(of).alias("index", "value")
    )
    non_null_df = exploded_df.filter("value is not null")
    return non_null_df.selectExpr(
        *SERIES_KEYS, *extra_cols, "index + 1 as d_num", "value as units"
    )


def week_total(array_sql: str, week_sql: str, missing_as_zero: bool = False) -> Column:
    """Sum a daily array over the week given by the SQL expression `week_sql`.

    Returns null if any day is null or, with `missing_as_zero`, only if all days are.
    """
    day_exprs = [f"get({array_sql}, 7 * ({week_sql}) + {day})" for day in range(7)]
    if not missing_as_zero:
        return expr(" + ".join(day_exprs))
    total_sql = " + ".join(f"coalesce({day_expr}, 0)" for day_expr in day_exprs)
    return expr(f"if(coalesce({', '.join(day_exprs)}) is null, null, {total_sql})")


def _with_lineage(series_df: DataFrame, lineage_fields: tuple[str, ...]) -> DataFrame:
    step_sql = "if(size(array_distinct(weeks.offset)) = size(weeks), 7, 1)"
    lineage_sql = f"struct({', '.join(f'piece.line.{field} as {field}' for field in lineage_fields)})"
    daily_lineage_sql = (
        f"transform(piece.values, value -> if(value is null, null, {lineage_sql}))"
    )
    values_sql = f"if(trace_step = 1, {daily_lineage_sql}, array({lineage_sql}))"
    segment_sql = (
        f"struct(int(piece.offset div trace_step) as offset, {values_sql} as values)"
    )
    return (
        series_df.withColumn("trace_step", evaluate_once(expr(step_sql)))
        .withColumn(
            "lines",
            evaluate_once(
                build_dense_array(f"transform(weeks, piece -> {segment_sql})")
            ),
        )
        .withColumns({field: col("lines")[field] for field in lineage_fields})
        .drop("lines")
    )
