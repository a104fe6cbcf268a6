"""Assign records to shards by weighted rendezvous hashing, using only built-in Spark functions.

Each shard scores a record by hashing the record's key with the shard index, and the lowest score
wins. Scores are independent across shards, so adding a shard only moves records into that shard,
and lowering a shard's weight only moves records out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    lit,
    log,
    struct,
    transform,
    when,
)

from shelfcast.llm.common.tables import add_group_row_numbers, uniform


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard i receives a share of keys proportional to `weights[i]`.

    A weight of 0 disables a shard without renumbering the others. Null is hashed like any other
    key, and ties go to the lowest shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and not all zero."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        # Sample an exponential distribution with the shard's weight as its rate. The minimum wins.
        score = when(weight > 0, -log(uniform(key, shard)) / weight).otherwise(math.inf)
        return struct(score.alias("wait"), shard.alias("shard"))

    return array_min(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each record's `shard` and `slot`, a contiguous zero-based row number within the shard.

    Slots are ordered by a hash of the key and the `ties` columns, so each shard is shuffled
    deterministically. Rows with equal keys, including null keys and duplicate rows, go to the same
    shard and get distinct slots. Existing `shard` and `slot` columns are overwritten, and empty
    input gives empty output.
    """
    sharded = records.withColumn("shard", shard_for_key(key, weights))
    return add_group_row_numbers(sharded, "shard", [key, *ties], "slot")[0]


def find_moved_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records that change shard under the new weights, with `from_shard` and `to_shard`."""
    shard_cols = {
        "from_shard": shard_for_key(key, old_weights),
        "to_shard": shard_for_key(key, new_weights),
    }
    return records.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))


def write_shards(assigned: DataFrame, path: str, slots_per_file: int = 100_000) -> None:
    """Write assigned records to a new directory, partitioned as `shard=S/part=P` and sorted by slot.

    Each shard is written in parallel, in parts of `slots_per_file` consecutive slots.
    """
    parts = assigned.withColumn("part", floor(col("slot") / slots_per_file))
    parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    parts.write.partitionBy("shard", "part").parquet(path)
