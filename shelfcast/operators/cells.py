"""Unpivot and validate the cells of the wide weekly files, by column name and never by position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, exists, explode, expr, when

from shelfcast.domain import ID_COLUMNS, LAST_OBSERVED_DAY, SERIES_KEYS
from shelfcast.functions.binding import evaluate_once
from shelfcast.functions.codes import is_sound
from shelfcast.functions.days import is_day_column, is_observed_day_column
from shelfcast.functions.numbers import count_duplicated_values, sum_or_zero

LINEAGE_COLUMNS = ("week_idx", "_source_file", "_source_row", "_batch_id", "_loaded_at")

_NORMALIZED_NAME_SQL = "replace(cell.name, 'D', 'd')"


def is_day_cell(cell: Column) -> Column:
    """Return whether a cell is non-null and in a day column, as opposed to D_TOTAL or a note."""
    return cell["units"].isNotNull() & is_day_column(cell["name"])


def explode_day_cells(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot to one row per day cell, keeping duplicates, negative units and invalid codes."""
    normalized_name = expr(f"{_NORMALIZED_NAME_SQL} as d")
    return (
        lines_df.select(
            *ID_COLUMNS, *LINEAGE_COLUMNS, *extra_cols, explode("cells").alias("cell")
        )
        .filter(is_day_cell(col("cell")))
        .select(
            *ID_COLUMNS, normalized_name, "cell.units", *LINEAGE_COLUMNS, *extra_cols
        )
    )


def filter_lines_with_days(lines_df: DataFrame) -> DataFrame:
    """Keep lines with at least one day cell, so codes can be checked without exploding cells."""
    return lines_df.filter(exists("cells", is_day_cell))


def filter_usable_lines(lines_df: DataFrame) -> DataFrame:
    """Keep lines with valid codes and a valid cell. Their series are those with daily sales."""
    has_valid_cell = exists(
        "cells",
        lambda cell: (cell["units"] >= 0) & is_observed_day_column(cell["name"]),
    )
    return lines_df.filter(is_sound() & has_valid_cell)


def day_name_prefix() -> Column:
    """Return a cell's day name without its last digit, a prefix shared by ten days."""
    return expr("left(d, length(d) - 1)")


def repeats(cells_df: DataFrame) -> DataFrame:
    """Return each series and prefix (`stem`) with duplicate days, counted in `n_repeated`."""
    return _aggregate_by_day_prefix(cells_df).filter("n_repeated > 0")


def count_series_days(validated_df: DataFrame) -> DataFrame:
    """Count the duplicated (`n_repeated`) and valid (`n_usable`) days of all series, as one row."""
    usable_count = expr(
        "bit_count(bit_or(if(defect is null, 1 << digit, 0))) as n_usable"
    )
    totals = (sum_or_zero(name).alias(name) for name in ("n_repeated", "n_usable"))
    return _aggregate_by_day_prefix(validated_df, usable_count).agg(*totals)


def validate_cells(lines_df: DataFrame) -> DataFrame:
    """Return the day cells with `defect`: the rejection reason, or null if the cell is valid.

    Defects don't depend on other rows. Cell names are first resolved against a lookup table of
    observed days. Only misses are pattern-matched and lowercased, which costs several times more.
    """
    cell = col("cell")
    is_observed = col("observed").isNotNull()
    defect = (
        when(~col("is_sound"), "bad_codes")
        .when(~is_observed, "unknown_day")
        .when(cell["units"] < 0, "negative")
    )
    normalized_name = expr(f"coalesce(observed, {_NORMALIZED_NAME_SQL}) as d")
    return (
        # Without evaluate_once, the codes would be validated again for every cell of a line.
        lines_df.withColumn("is_sound", evaluate_once(is_sound()))
        .select(
            *ID_COLUMNS, *LINEAGE_COLUMNS, "is_sound", explode("cells").alias("cell")
        )
        .join(
            broadcast(_build_observed_day_names(lines_df.sparkSession)),
            expr("cell.name = name"),
            "left",
        )
        .filter(cell["units"].isNotNull() & (is_observed | is_day_column(cell["name"])))
        .select(
            *ID_COLUMNS,
            normalized_name,
            "cell.units",
            *LINEAGE_COLUMNS,
            defect.alias("defect"),
        )
    )


def _aggregate_by_day_prefix(cells_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    last_digit_sql = "ascii(substr(d, -1)) - ascii('0')"
    return (
        cells_df.withColumns({"stem": day_name_prefix(), "digit": expr(last_digit_sql)})
        .groupBy(*SERIES_KEYS, "stem")
        .agg(
            count_duplicated_values("digit", range(10)).alias("n_repeated"), *extra_aggs
        )
    )


def _build_observed_day_names(spark: SparkSession) -> DataFrame:
    """Build a lookup from each observed day's `name`, in either case, to lowercase `observed`."""
    return spark.range(1, LAST_OBSERVED_DAY + 1, numPartitions=1).selectExpr(
        "explode(array('D_' || id, 'd_' || id)) as name", "'d_' || id as observed"
    )
