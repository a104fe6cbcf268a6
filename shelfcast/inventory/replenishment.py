"""Reorder points and order quantities per series, based on forecasts and their past errors.

Input windows must have `dept_id`, `demand_class` (nullable) and `price` columns. They must also
include the horizon window, whose forecast provides the lead-time demand.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    when,
)

from shelfcast.domain import HORIZON_START, SERIES_KEYS, YEAR_DAYS
from shelfcast.forecasting.accuracy import compute_lead_time_skill
from shelfcast.forecasting.windows import add_lead_time_blocks
from shelfcast.inventory import safety_stock
from shelfcast.inventory.safety_stock import (
    value_in_window,
    explode_service_levels,
    collect_sorted_errors,
)
from shelfcast.session import materialize, enable_skew_split, repartition_by_keys

# A series needs this many blocks with sales to estimate the upper tail of its own errors.
MIN_SELLING_BLOCKS = 10


@dataclass(frozen=True)
class ReplenishmentAssumptions:
    """Planning inputs missing from the data: lead time, service target, order and holding costs."""

    lead_days: int = safety_stock.BASE_LEAD_DAYS
    service_pct: int = 95
    order_cost: float = 5.0
    holding_rate: float = safety_stock.ANNUAL_HOLDING_RATE


def compute_pooled_reorder_points(
    windows: DataFrame,
    lead_times: Sequence[int] = safety_stock.LEAD_DAYS,
    percents: Sequence[int] = safety_stock.SERVICE_LEVEL_PERCENTS,
    method_cols: Sequence[str] = ("model",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute safety stock and reorder point per method, series, lead time and service target.

    Slow-moving series are flagged `is_pooled` and use the percentile of all errors in their
    department and demand class instead of their own. Series without a lead-time forecast from the
    method are omitted from the output, but their errors still contribute to the pool.
    """
    pool_keys = [*method_cols, "lead_days", "dept_id", "demand_class"]
    selling_blocks_sql = (
        "filter(actuals, (units, block) -> units > 0 and errors[block] is not null)"
    )
    history = materialize(
        repartition_by_keys(
            add_lead_time_blocks(windows.fillna("none", ["demand_class"]), lead_times),
            *SERIES_KEYS,
        )
        .groupBy(*pool_keys, *SERIES_KEYS, *keep)
        .agg(
            collect_sorted_errors(lit(True)).alias("errors"),
            expr(
                f"sum(size({selling_blocks_sql})) < {MIN_SELLING_BLOCKS} as is_pooled"
            ),
            value_in_window(HORIZON_START, "lead_demand"),
            value_in_window(HORIZON_START, "price"),
        )
    )
    pooled_stocks = safety_stock.compute_pooled_percentiles(
        history, pool_keys, percents
    )
    pooled_stocks = pooled_stocks.select(
        *pool_keys, "service_pct", col("safety_stock").alias("pooled_stock")
    )
    stock = when(col("is_pooled"), col("pooled_stock")).otherwise(col("safety_stock"))
    return (
        explode_service_levels(
            history.filter("lead_demand is not null"), "errors", percents=percents
        )
        .join(enable_skew_split(pooled_stocks), [*pool_keys, "service_pct"], "left")
        .select(
            *method_cols,
            *SERIES_KEYS,
            *keep,
            "lead_days",
            "service_pct",
            size("errors").cast("long").alias("n_blocks"),
            "is_pooled",
            "lead_demand",
            stock.alias("safety_stock"),
            (col("lead_demand") + stock).alias("reorder_point"),
            (stock * col("price")).alias("stock_value"),
            "price",
        )
    )


def build_replenishment_plan(
    windows: DataFrame,
    assumptions: ReplenishmentAssumptions = ReplenishmentAssumptions(),
) -> DataFrame:
    """Select a forecast method for each series and compute its reorder point and order quantity.

    Methods are ranked within each ABC class by skill relative to the `baseline` feature, with ties
    broken in favor of baselines and then by name. Each series uses the top-ranked method that
    forecasts its full lead time. The quantity is the economic order quantity (EOQ), or null if the
    series has no price. `windows` must also have `abc_class` and `is_baseline` columns.
    """
    windows = materialize(windows)
    method_cols = ["model", "is_baseline"]
    skill_scores = compute_lead_time_skill(
        windows, ["abc_class", *method_cols], assumptions.lead_days
    )
    candidates = compute_pooled_reorder_points(
        windows,
        [assumptions.lead_days],
        [assumptions.service_pct],
        method_cols,
        keep=["abc_class"],
    ).join(
        enable_skew_split(skill_scores.select("abc_class", *method_cols, "skill")),
        ["abc_class", *method_cols],
        "left",
    )

    skill = F.round("skill", 9)
    sort_key = struct(skill.isNull(), -skill, ~col("is_baseline"), "model")
    selected = candidates.groupBy(*SERIES_KEYS).agg(
        min_by(struct("*"), sort_key).alias("option")
    )
    annual_demand = greatest(
        col("lead_demand") * (YEAR_DAYS / assumptions.lead_days), lit(0.0)
    )
    holding_cost = assumptions.holding_rate * col("price").cast("double")
    order_quantity = sqrt(2 * annual_demand * assumptions.order_cost / holding_cost)
    cols_to_round = ("lead_demand", "safety_stock", "reorder_point")
    return (
        selected.select("option.*")
        .withColumn("order_quantity", F.round(order_quantity, 6))
        .withColumns({name: F.round(name, 6) for name in cols_to_round})
        .selectExpr(
            *SERIES_KEYS,
            "abc_class",
            "model as method",
            "is_baseline",
            "lead_demand",
            "is_pooled",
            "safety_stock",
            "reorder_point",
            "order_quantity",
        )
    )
