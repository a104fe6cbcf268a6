"""Four data quality reports with a total of 42 numbered, non-blocking checks.

Each check reports the number of `affected` cases out of those `evaluated`. Checks that share an
input are aggregated in a single pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    grouping,
    inline_outer,
    length,
    lit,
    sign,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from shelfcast.domain import (
    CATEGORIES,
    ID_COLUMNS,
    EVENT_TYPES,
    LAST_OBSERVED_DAY,
    SERIES_KEYS,
    STATES,
)
from shelfcast.functions.arrays import count_non_null
from shelfcast.functions.binding import evaluate_once
from shelfcast.functions.codes import ITEM_ID_PATTERN, STORE_ID_PATTERN, is_sound
from shelfcast.functions.days import (
    day_to_date,
    parse_day_number,
    days_in_week,
    is_christmas,
    is_day_column,
)
from shelfcast.operators.cells import (
    explode_day_cells,
    is_day_cell,
    filter_lines_with_days,
)
from shelfcast.operators.daily import priced_days
from shelfcast.operators.history import repartition_by_store, explode_daily_rows
from shelfcast.operators.prices import compute_price_spans, with_outlier_flags
from shelfcast.operators.spikes import is_spike, with_typical_sale
from shelfcast.quality.anomalies import (
    CLOSURE_FACTOR,
    LOW_SALES_FACTOR,
    is_low,
    with_rolling_median,
)
from shelfcast.quality.audits import (
    BUSINESS_RULES,
    LEVELS,
    catalogues,
    parent_links,
    series_sides,
)
from shelfcast.quality.loads import last_successes
from shelfcast.session import materialize

# Shelf prices rarely end in these digits, so they indicate a weekly average of several prices.
UNUSUAL_CENT_DIGITS = (2, 3, 4, 6)

Measure = tuple[Column, Column]


def check_completeness(
    lines_df: DataFrame,
    load_log_df: DataFrame,
    calendar_df: DataFrame,
    series_df: DataFrame,
    prices_df: DataFrame,
) -> DataFrame:
    """Check for missing weeks, rows, days and prices, and for pre-launch zeros.

    1. Weeks without cells.
    2. Weeks with the wrong number of days or cells.
    3. Weeks whose row count differs from the load log.
    4. Series with the wrong number of cells.
    5. Days missing from the calendar.
    6. Pre-launch rows.
    7. Pre-launch rows relative to zero-sales rows.
    8. Sales before launch.
    9. Post-launch rows without a price.
    10. Sales without a price.
    11. Series with gaps in their price history.
    12. Days without an event.
    """
    # Count lines by week and column layout (low cardinality) and by series in a single pass.
    layout_cols = ["week_idx", "names"]
    counts_df = materialize(
        lines_df.withColumn(
            "names", evaluate_once(F.filter("cells", is_day_cell)["name"])
        )
        .withColumns({"n_cells": size("names"), "is_sound": is_sound()})
        .groupingSets([layout_cols, list(SERIES_KEYS)], *layout_cols, *SERIES_KEYS)
        .agg(
            count("*").alias("n_lines"),
            F.sum("n_cells").alias("n_cells"),
            bool_or("is_sound").alias("is_sound"),
            (grouping("week_idx") == 1).alias("is_series"),
        )
    )
    layout_counts_df = counts_df.filter("not is_series")
    series_counts_df = counts_df.filter("is_series")
    delivered_days_df = layout_counts_df.withColumn("name", explode("names"))
    delivered_days_df = delivered_days_df.withColumn(
        "d", substring("name", 3, length("name"))
    )
    n_series = series_counts_df.agg(count_if("is_sound")).scalar()
    weeks_df = (
        delivered_days_df.groupBy("week_idx")
        .agg(count_distinct("d").alias("n_days"), F.sum("n_lines").alias("n_cells"))
        .withColumns({"due_days": days_in_week(col("week_idx")), "n_series": n_series})
    )
    n_expected_weeks = F.max("week_idx") + 1
    loaded_counts_df = layout_counts_df.groupBy("week_idx").agg(
        F.sum("n_lines").alias("count")
    )
    reconciliation_df = loaded_counts_df.join(
        last_successes(load_log_df), "week_idx", "left"
    )
    n_delivered_days = delivered_days_df.agg(count_distinct("d")).scalar()
    series_lengths_df = series_counts_df.filter("n_cells > 0").withColumn(
        "all_days", n_delivered_days
    )
    priced_days_df = priced_days(series_df.filter("launch_week is not null"))
    return _build_report(
        _aggregate_checks(
            weeks_df,
            {
                1: (n_expected_weeks - count("*"), n_expected_weeks),
                2: _share("n_days != due_days or n_cells != due_days * n_series"),
            },
        ),
        _aggregate_checks(reconciliation_df, {3: _share("not count <=> rows_loaded")}),
        _aggregate_checks(series_lengths_df, {4: _share("n_cells != all_days")}),
        _aggregate_checks(
            priced_days_df,
            {
                6: _share("is_pre_launch"),
                7: (_count_if("is_pre_launch"), _count_if("units = 0")),
                8: _share("units > 0", among="is_pre_launch"),
                9: _share("sell_price is null", among="not is_pre_launch"),
                10: _share(BUSINESS_RULES["sale_without_price"]),
            },
        ),
        _aggregate_checks(
            compute_price_spans(prices_df), {11: _share("n_gap_weeks > 0")}
        ),
        _aggregate_checks(
            calendar_df,
            {
                5: (F.max("d_num") - count_distinct("d_num"), F.max("d_num")),
                12: _share("not is_event_day"),
            },
        ),
    ).drop("detail")


def precision(series_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Check for valid but suspicious values. `detail` lists the cases for checks 1 and 3.

    1. Dates with a suspected chain-wide closure.
    2. Suspected chain-wide closures other than Christmas.
    3. Store-days with a suspected closure, excluding Christmas.
    4. Store-days with low sales, excluding Christmas.
    5. Series with a sales spike.
    6. Sales spikes.
    7. Extreme prices.
    8. One-cent prices.
    9. Prices with an unusual last digit.
    """
    day_num = col("d_num")
    is_chain_total = col("store_id").isNull()
    totals_df = (
        explode_daily_rows(repartition_by_store(series_df))
        .groupBy("store_id", "d_num")
        .agg(F.sum("units").alias("units"))
        .groupingSets([["store_id", "d_num"], ["d_num"]], "store_id", "d_num")
        .agg(F.sum("units").alias("units"))
    )
    is_chain_closed = is_chain_total & is_low(CLOSURE_FACTOR)
    is_store_closed = ~is_chain_total & ~is_christmas(day_num) & is_low(CLOSURE_FACTOR)

    measures = {
        1: _share(is_chain_closed, among=is_chain_total),
        2: _share(~is_christmas(day_num), among=is_chain_closed),
        3: _share(is_store_closed, among=~is_chain_total),
        4: _share(
            ~is_christmas(day_num) & is_low(LOW_SALES_FACTOR), among=~is_chain_total
        ),
    }
    detail_conditions = {1: is_chain_closed, 3: is_store_closed}
    # Format each date's cases in parallel, leaving only one string per date to concatenate.
    daily_checks_df = (
        with_rolling_median(totals_df, "store_id")
        .groupBy("d_num")
        .agg(
            *(
                array(*measure).alias(f"share_{check_no}")
                for check_no, measure in measures.items()
            ),
            *(
                _format_matching_totals(cond).alias(f"cases_{check_no}")
                for check_no, cond in detail_conditions.items()
            ),
        )
    )

    n_spikes = size(
        F.filter("units", lambda units: is_spike(units, col("median_nonzero")))
    )
    spikes_df = with_typical_sale(series_df).withColumn(
        "n_spikes", evaluate_once(n_spikes)
    )
    return _build_report(
        _aggregate_checks(
            daily_checks_df,
            {
                n: (F.sum(col(f"share_{n}")[0]), F.sum(col(f"share_{n}")[1]))
                for n in measures
            },
            details={
                n: _concat_ordered(col(f"cases_{n}"), "d_num")
                for n in detail_conditions
            },
        ),
        _aggregate_checks(
            spikes_df,
            {
                5: _share("n_spikes > 0"),
                6: (F.sum("n_spikes"), F.sum(count_non_null("units"))),
            },
        ),
        _aggregate_checks(
            with_outlier_flags(prices_df),
            {
                7: _share("is_extreme"),
                8: _share("is_one_cent"),
                9: _share(f"bigint(sell_price * 100) % 10 in {UNUSUAL_CENT_DIGITS}"),
            },
        ),
    )


def check_consistency(lines_df: DataFrame, sell_prices_df: DataFrame) -> DataFrame:
    """Check for conflicting codes across the distinct combinations of the six ID columns.

    1. IDs that do not match their item and store.
    2. Codes that are not prefixed with their parent's code.
    3. Items with multiple parents.
    4. Departments with multiple parents.
    5. Stores with multiple parents.
    6. Stores with missing items.
    7. ID combinations without prices.
    8. Priced series without sales.
    """
    distinct_ids_df = materialize(
        filter_lines_with_days(lines_df).select(*ID_COLUMNS).distinct()
    )
    prefix_mismatch_sql = " or ".join(
        f"not startswith({child}, {parent} || '_')" for child, parent in LEVELS.values()
    )
    links_by_child = parent_links(distinct_ids_df).groupBy("level", "child")
    return _build_report(
        _aggregate_checks(
            distinct_ids_df,
            {
                1: _share("id != item_id || '_' || store_id || '_evaluation'"),
                2: _share(prefix_mismatch_sql),
            },
        ),
        _aggregate_checks(
            links_by_child.agg(count("parent").alias("n_parents")),
            {
                check_no: _share("n_parents > 1", among=col("level") == level)
                for check_no, level in enumerate(LEVELS, start=3)
            },
        ),
        _aggregate_checks(
            catalogues(distinct_ids_df), {6: _share("missing_items > 0")}
        ),
        _aggregate_checks(
            series_sides(distinct_ids_df, sell_prices_df),
            {
                7: (expr("sum(if(is_matched, 0, sales_rows))"), F.sum("sales_rows")),
                8: _share("not is_matched", among="price_rows > 0"),
            },
        ),
    ).drop("detail")


def check_validity(
    lines_df: DataFrame, sell_prices_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Check ranges, formats and allowed values. Nulls fail a check only where stated.

    1. Cells with negative units.
    2. Cells with null units.
    3. Cells with a malformed day name.
    4. Cells for a day outside the observed range.
    5. Cells for a day in a different week.
    6. Malformed codes.
    7. Null or non-positive prices.
    8. Prices with a malformed week.
    9. Calendar days with the wrong date.
    10. Calendar days with the wrong weekday.
    11. Calendar days with a SNAP value other than 0 or 1.
    12. Calendar days with an unknown event type.
    13. Calendar days with an event that has only a name or only a type.
    """
    day_num = substr("d", lit(3)).try_cast("long")
    cell_counts_df = (
        explode_day_cells(lines_df)
        .groupBy("week_idx", "d", sign("units").alias("sign"))
        .count()
    )

    def count_cells(condition: Column) -> Measure:
        return F.sum(when(condition, col("count"))), F.sum("count")

    has_invalid_code = (
        ~col("item_id").rlike(ITEM_ID_PATTERN)
        | ~col("store_id").rlike(STORE_ID_PATTERN)
        | expr(f"cat_id not in {CATEGORIES} or state_id not in {STATES}")
    )
    valid_week_sql = (
        "wm_yr_wk between 10000 and 19999 and wm_yr_wk % 100 between 1 and 53"
    )
    return _build_report(
        _aggregate_checks(
            cell_counts_df,
            {
                1: count_cells(col("sign") < 0),
                2: count_cells(col("sign").isNull()),
                3: count_cells(~is_day_column(col("d"))),
                4: count_cells(
                    day_num.isNull() | ~day_num.between(1, LAST_OBSERVED_DAY)
                ),
                5: count_cells(~col("week_idx").eqNullSafe(floor((day_num - 1) / 7))),
            },
        ),
        _aggregate_checks(
            filter_lines_with_days(lines_df).select(*ID_COLUMNS[1:]).distinct(),
            {6: _share(has_invalid_code)},
        ),
        _aggregate_checks(
            sell_prices_df,
            {
                7: _share("sell_price is null or sell_price <= 0"),
                8: _share(f"not ({valid_week_sql})"),
            },
        ),
        _aggregate_checks(
            calendar_df,
            {
                9: _share(col("date") != day_to_date(parse_day_number(col("d")))),
                10: _share("not startswith(weekday, dayname(date))"),
                11: _share(
                    _any_of_sql(
                        "snap_{0} not in (0, 1)", [state.lower() for state in STATES]
                    )
                ),
                12: _share(
                    _any_of_sql(f"event_type_{{0}} not in {EVENT_TYPES}", [1, 2])
                ),
                13: _share(
                    _any_of_sql(
                        "isnull(event_name_{0}) != isnull(event_type_{0})", [1, 2]
                    )
                ),
            },
        ),
    ).drop("detail")


def _any_of_sql(template: str, suffixes: list) -> str:
    return " or ".join(template.format(suffix) for suffix in suffixes)


def _to_column(condition: Column | str) -> Column:
    return expr(condition) if isinstance(condition, str) else condition


def _count_if(condition: Column | str) -> Column:
    return count_if(_to_column(condition))


def _share(affected: Column | str, among: Column | str = "true") -> Measure:
    return _count_if(_to_column(affected) & _to_column(among)), _count_if(among)


def _format_matching_totals(condition: Column) -> Column:
    """Aggregate a date's totals that match `condition` into one string, ordered by store."""
    date = day_to_date(col("d_num")).cast("string")
    units = format_string("(%d u)", "units")
    return _concat_ordered(
        when(condition, concat_ws(" ", "store_id", date, units)), "store_id"
    )


def _concat_ordered(text: Column, order_col: str) -> Column:
    """Concatenate a group's non-null strings in `order_col` order; null if there are none."""
    entries = collect_list(
        when(text.isNotNull(), struct(order_col, text.alias("text")))
    )
    return when(size(entries) > 0, array_join(sort_array(entries)["text"], ", "))


def _aggregate_checks(
    df: DataFrame,
    measures: dict[int, Measure],
    details: dict[int, Column] | None = None,
) -> DataFrame:
    def build_check_result(check_no: int) -> Column:
        affected, evaluated = (
            coalesce(n, lit(0)).cast("long") for n in measures[check_no]
        )
        detail = (details or {}).get(check_no, lit(None).cast("string"))
        return struct(
            lit(check_no).alias("check_no"),
            affected.alias("affected"),
            evaluated.alias("evaluated"),
            detail.alias("detail"),
        )

    return df.agg(array(*map(build_check_result, measures)).alias("lines")).select(
        inline_outer("lines")
    )


def _build_report(*check_dfs: DataFrame) -> DataFrame:
    percent_sql = "cast(try_divide(100 * cast(affected as decimal(20,0)), evaluated) as decimal(12,2))"
    report_df = reduce(DataFrame.union, check_dfs)
    return report_df.selectExpr(
        "check_no", "affected", "evaluated", f"{percent_sql} as pct", "detail"
    )
