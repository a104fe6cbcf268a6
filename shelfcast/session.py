"""Spark session setup and helpers for checkpointing, joins, partitioning and concurrent jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
MAX_CONCURRENT_JOBS = 8

# Target input file bytes per shuffle partition. Sales data expands about 30x during a sort.
FILE_BYTES_PER_PARTITION = 4 * 1024 * 1024
_UNKNOWN_SIZE = 2**63 - 1

# These can only be set when the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster or caller can override. They affect performance only, not results.
DEFAULT_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales data compresses about 70x, so default-sized partitions are far too large for one task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Most jobs start with the same stages, and this lets them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, config: dict | None = None
) -> SparkSession:
    """Get or create a session with the library's configuration. Omit `master` with spark-submit."""
    builder = SparkSession.builder.appName("shelfcast").config(map=STARTUP_CONFIG)
    builder = builder.master(master) if master else builder
    spark = builder.config(map=config or {}).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it fits in `max_bytes`, else a sort-merge join.

    Adaptive query execution (AQE) would make the same choice, but only after shuffling the other
    side of the join.
    """
    df = materialize(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return df.hint("broadcast" if (size_bytes or 0) <= max_bytes else "merge")


def enable_skew_split(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that AQE can split skewed keys when it is joined.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not true of
    an aggregation on the join keys. A side that turns out to be small is still broadcast.
    """
    return aggregated_df.hint("rebalance")


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the shuffle partition count from `df`'s largest source, at least the default count.

    AQE coalesces the partitions of a sort but never splits them, so a fixed count would make task
    memory grow with the data. Spark has already listed the files, so this does not trigger a job.
    Checkpointed inputs need at least their existing partition count.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = list(map(leaves.apply, range(leaves.size())))
    sizes = [
        s.relation().sizeInBytes() for s in sources if s.nodeName() == "LogicalRelation"
    ]
    max_size_bytes = max((size for size in sizes if size != _UNKNOWN_SIZE), default=0)
    file_partitions = math.ceil(max_size_bytes / FILE_BYTES_PER_PARTITION)
    rdd_partition_counts = [
        s.rdd().getNumPartitions() for s in sources if s.nodeName() == "LogicalRDD"
    ]
    return max(
        file_partitions, *rdd_partition_counts, _get_default_partitions(df.sparkSession)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, sized by `estimate_num_partitions`. Later steps reuse the shuffle."""
    return df.repartition(
        *_partition_count_args(df.sparkSession, estimate_num_partitions(df)), *keys
    )


def repartition_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Like `repartition_by_keys`, for file scans where one split decompresses to gigabytes.

    A task streams its shuffle output only up to the bypass merge threshold (200 partitions by
    default) and buffers all rows above it. The partition count is therefore capped at the threshold
    unless a partition, which is both sorted and buffered, would exceed half a split.
    """
    spark = df.sparkSession
    num_partitions = estimate_num_partitions(df)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    if num_partitions * FILE_BYTES_PER_PARTITION <= bypass_threshold * split_bytes / 2:
        num_partitions = min(num_partitions, bypass_threshold)
    return df.repartition(*_partition_count_args(spark, num_partitions), *keys)


def repartition_by_range(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition by `order_cols`, sized by `estimate_num_partitions`."""
    return df.repartitionByRange(
        *_partition_count_args(df.sparkSession, estimate_num_partitions(df)),
        *order_cols,
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _partition_count_args(spark: SparkSession, num_partitions: int) -> list[int]:
    # Omitting the explicit count lets AQE coalesce small partitions.
    return [num_partitions] if num_partitions > _get_default_partitions(spark) else []


def _get_default_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
