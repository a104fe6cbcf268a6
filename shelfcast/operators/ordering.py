"""Running totals over a whole table, without moving it into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from shelfcast.functions.numbers import sum_or_zero
from shelfcast.session import materialize, repartition_by_keys, repartition_by_range
from shelfcast.sources.tables import create_local_df


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add the cumulative sum of each of `measures`, ordered by `order_by`.

    The input is range-partitioned on `order_by`, which must be unique. Each partition is summed
    independently and offset by the totals of the preceding partitions. Range partitioning samples
    the input and so reads it twice: materialize it first if it is expensive to compute.
    """
    # The range bounds are sampled, so a recomputation after a lost executor could move rows.
    partitioned_df = repartition_by_range(df, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)

    # One row per partition, which bounds both what is collected and what is broadcast.
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(sum_or_zero(v).alias(k) for k, v in measures.items())
    )
    offset_rows, cumulative_sums = [], [0] * len(measures)
    for partition_id, *subtotals in sorted(subtotals_df.collect()):
        offset_rows.append((partition_id, *cumulative_sums))
        cumulative_sums = [
            acc + subtotal
            for acc, subtotal in zip(cumulative_sums, subtotals, strict=True)
        ]
    offsets_df = create_local_df(df.sparkSession, offset_rows, subtotals_df.schema)

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    joined_df = repartition_by_keys(partitioned_df, "_range").join(
        broadcast(offsets_df), "_range"
    )
    return joined_df.withColumns(running_totals).drop("_range")
