"""Skew-tolerant helpers for sampling and numbering rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfcast.session import materialize

BLOOM_FILTER_WORDS = 1 << 20
# Buckets are hash-partitioned across tasks, so the load balances only if each task gets several.
BUCKETS_PER_TASK = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_temp_column_names(*prefixes: str) -> list[str]:
    """Generate unique temporary column names that won't collide with the caller's columns."""
    return [f"{prefix}_{uuid.uuid4().hex[:12]}" for prefix in prefixes]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def bloom_prefilter(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose long `key` occurs in `other_df` (including null), plus some false positives.

    Use before an exact join to avoid most of its shuffle. The Bloom filter has at most
    `BLOOM_FILTER_WORDS` words, so the broadcast is bounded and additional keys only raise the
    false positive rate.
    """
    word_col, bits_col = make_temp_column_names("word", "bits")
    hash_sql = f"xxhash64(bigint({key}))"
    word_index_sql = f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})"
    bit_index_sql = f"int(shiftrightunsigned({hash_sql}, 58))"
    bloom_filter = other_df.groupBy(expr(f"{word_index_sql} as {word_col}"))
    bloom_filter = bloom_filter.agg(
        expr(f"bit_or(shiftleft(1L, {bit_index_sql})) as {bits_col}")
    )
    might_contain = expr(
        f"{word_index_sql} = {word_col} and getbit({bits_col}, {bit_index_sql}) = 1"
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def add_group_row_numbers(
    df: DataFrame, group_col: str, keys: Sequence[str], output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign consecutive zero-based row numbers within each non-null group, ordered by key hash.

    Returns the rows with their number in `output_col`, and a DataFrame of each group's `size`.

    To avoid shuffling a whole group to one task, the hash range is split into buckets. Each bucket
    is numbered independently and offset by the row count of the preceding buckets. A bucket skewed
    by a hot key is split further by source partition, which then takes precedence in the ordering.
    """
    hash_col, bucket_col, partition_col, size_col, offset_col = make_temp_column_names(
        "order", "cell", "origin", "size", "offset"
    )
    num_partitions = get_shuffle_partitions(df)
    row_count = count("*").alias(size_col)
    bucketed = df.withColumn(hash_col, uniform(lit(output_col), *keys))
    bucketed = bucketed.withColumn(
        bucket_col, floor(col(hash_col) * (num_partitions * BUCKETS_PER_TASK))
    )
    bucketed = materialize(bucketed.withColumn(partition_col, spark_partition_id()))
    bucket_sizes = materialize(bucketed.groupBy(group_col, bucket_col).agg(row_count))
    (total_rows,) = bucket_sizes.agg(F.sum(size_col)).first()
    # Fewer than `num_partitions` buckets can exceed the mean partition size, bounding the broadcast.
    is_skewed = col(size_col) > max((total_rows or 0) // num_partitions, 1000)
    skewed_buckets = broadcast(bucket_sizes.filter(is_skewed))

    split_sizes = (
        bucketed.join(skewed_buckets, [group_col, bucket_col], "left_semi")
        .groupBy(group_col, bucket_col, partition_col)
        .agg(row_count)
    )
    split_sizes = split_sizes.unionByName(
        bucket_sizes.filter(~is_skewed).withColumn(partition_col, lit(0))
    )
    preceding_count = F.sum(size_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col, partition_col)
    ) - col(size_col)
    offsets = split_sizes.select(
        group_col, bucket_col, partition_col, preceding_count.alias(offset_col)
    )
    split_window = Window.partitionBy(group_col, bucket_col, partition_col).orderBy(
        hash_col, *keys
    )
    result = (
        bucketed.join(skewed_buckets, [group_col, bucket_col], "left")
        .withColumn(partition_col, when(is_skewed, col(partition_col)).otherwise(0))
        .join(offsets.hint("merge"), [group_col, bucket_col, partition_col])
        .select(
            *(
                f"`{column.replace('`', '``')}`"
                for column in df.drop(output_col).columns
            ),
            (col(offset_col) + row_number().over(split_window) - 1).alias(output_col),
        )
    )
    return result, bucket_sizes.groupBy(group_col).agg(F.sum(size_col).alias("size"))
