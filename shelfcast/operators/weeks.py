"""Build and deduplicate line weeks, a compact format for shuffling valid sales.

A line week holds the series keys, a `week`, the source `line`, and the week's seven `units`, with
null where the line has no valid cell. If several cover the same day, the latest loaded one wins.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
)

from shelfcast.domain import (
    LAST_OBSERVED_DAY,
    LAST_OBSERVED_WEEK,
    LOAD_ORDER_COLUMNS,
    SERIES_KEYS,
)
from shelfcast.functions.binding import evaluate_once
from shelfcast.functions.codes import has_series_keys, is_sound
from shelfcast.session import repartition_by_keys, repartition_scan

_LINE_FIELDS = (*LOAD_ORDER_COLUMNS, "week_idx")

# Lines for one series and week are salted into this many buckets and deduplicated in parallel.
SALT_BUCKETS = 256


def to_line_weeks(lines_df: DataFrame) -> DataFrame:
    """Convert valid wide-format lines to line weeks, one for each week that a line covers.

    A line's column names are joined to a lookup of day names to find its weeks, and each week's
    seven cells are then selected by name. Most lines contain only their own week's days in order,
    so only their first name needs a lookup.

    This is the largest scan in the library, so it avoids higher-order functions, which are
    interpreted rather than compiled.
    """
    layouts_df = _build_week_layouts(lines_df.sparkSession)
    full_weeks_df = layouts_df.filter(
        f"week < {LAST_OBSERVED_DAY // 7}"
    ).withColumnRenamed("week", "week_idx")
    cell_arrays_df = (
        lines_df.filter(has_series_keys())
        .join(broadcast(full_weeks_df), "week_idx", "left")
        .select(
            *SERIES_KEYS,
            struct(*_LINE_FIELDS).alias("line"),
            col("cells.name").alias("names"),
            col("cells.units").alias("values"),
            expr(
                "(cells.name in (upper, lower) and get(cells, 0).units >= 0) as in_order"
            ),
            is_sound().alias("is_sound"),
        )
    )
    # A valid cell emits its week unless the previous cell covers it. Duplicates are harmless.
    lookup_names_sql = "if(is_sound, if(in_order, slice(names, 1, 1), names), null)"
    already_emitted_sql = (
        "get(values, index - 1) >= 0 and array_contains(either, get(names, index - 1))"
    )
    weeks_df = (
        cell_arrays_df.selectExpr(
            "*", f"posexplode({lookup_names_sql}) as (index, name)"
        )
        .join(broadcast(layouts_df.withColumn("name", explode("either"))), "name")
        .filter(f"get(values, index) >= 0 and ({already_emitted_sql}) is not true")
        # Split the generated code here; a single method would be too large for the JVM to compile.
        .withColumn("week", evaluate_once(col("week")))
    )
    position_sql = "array_position(names, get(upper, {i})) + array_position(names, get(lower, {i}))"
    cell_template = (
        f"get(values, if(in_order, {{i}}, int({position_sql}) - 1)) as cell_{{i}}"
    )
    units_sql = _week_array_sql("if(cell_{i} >= 0, cell_{i}, null)")
    day_cells_df = weeks_df.selectExpr("*", *_format_per_day(cell_template))
    return day_cells_df.selectExpr(
        *SERIES_KEYS, "week", "line", f"{units_sql} as units"
    )


def deduplicate_line_weeks(weeks_df: DataFrame) -> DataFrame:
    """Keep the latest loaded line week for each series, week and set of non-null days.

    The latest value for every day is preserved, and at most 127 rows remain per series and week,
    partitioned by series. The output can be deduplicated again together with new rows.

    Selecting the latest line requires a sort, and a sales file split decompresses to dozens of
    times its size. The sort therefore runs on shuffle partitions, whose count scales with the
    input, rather than in the scan stage. Rows are deduplicated per salt bucket first, so that
    heavily duplicated lines do not skew the task for their series.
    """
    salted_df = weeks_df.withColumn("_share", pmod(F.hash("line"), lit(SALT_BUCKETS)))
    partially_deduped_df = _keep_last_loaded(
        repartition_scan(salted_df, *SERIES_KEYS, "week", "_share"), "_share"
    )
    return _keep_last_loaded(repartition_by_keys(partially_deduped_df, *SERIES_KEYS))


def get_deduplicated_line_weeks(lines_df: DataFrame) -> DataFrame:
    """Return deduplicated line weeks, bounded per series and so safe to aggregate into arrays."""
    return deduplicate_line_weeks(to_line_weeks(lines_df))


def _keep_last_loaded(weeks_df: DataFrame, *extra_keys: str) -> DataFrame:
    day_bitmask = expr(
        " + ".join(_format_per_day("if(get(units, {i}) is null, 0, 1 << {i})"))
    )
    # The window sorts by its partition keys; a leading hash avoids nearly all string comparisons.
    sort_prefix = F.hash(*SERIES_KEYS).cast("long") * (LAST_OBSERVED_WEEK + 1) + col(
        "week"
    )
    dedup_window = Window.partitionBy(
        sort_prefix, "week", *SERIES_KEYS, day_bitmask, *extra_keys
    )
    rank = row_number().over(dedup_window.orderBy(desc("line"), desc("units")))
    return (
        weeks_df.withColumn("rank", rank)
        .filter("rank = 1")
        .select(*SERIES_KEYS, "week", "line", "units")
    )


def _build_week_layouts(spark: SparkSession) -> DataFrame:
    """Build a lookup of each observed `week`'s day names in `upper`, `lower` and `either` case."""
    day_template = f"if(7 * id + {{i}} < {LAST_OBSERVED_DAY}, 7 * id + {{i}} + 1, null)"
    upper_sql, lower_sql = (
        _week_array_sql(f"'{prefix}_' || {day_template}") for prefix in "Dd"
    )
    return spark.range(0, LAST_OBSERVED_WEEK + 1, numPartitions=1).selectExpr(
        "int(id) as week",
        f"{upper_sql} as upper",
        f"{lower_sql} as lower",
        "upper || lower as either",
    )


def _format_per_day(template: str) -> list[str]:
    return [template.format(i=i) for i in range(7)]


def _week_array_sql(template: str) -> str:
    return f"array({', '.join(_format_per_day(template))})"
