"""Apply vectorized functions to a DataFrame in Arrow batches of bounded byte size.

The functions may capture a model in their closure. PySpark broadcasts large closures, so any model
passed this way must have a bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.common.arrays import sizes_to_offsets, runs

MEGABYTE = 1 << 20

# Each batch occupies several off-heap buffers during transfer to Python, so the default 64 MB would
# use hundreds of MB per task. This limit applies unless the cluster or the caller sets its own.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * MEGABYTE

ColumnBatch = dict[str, object]


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def make_text_udf(
    func: Callable[..., ColumnBatch], schema: str, chunk_bytes: int = MEGABYTE
) -> Callable[..., dict[str, Column]]:
    """Wrap `func(texts, *others)`, which must return one row per text, in an Arrow UDF.

    The wrapper takes columns and returns the fields of `schema` by name, ready for `withColumns`.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunk_results = [
            pa.record_batch(
                func(*(column[start:end] for column in columns)), schema=arrow_schema
            )
            for start, end in _chunk_bounds(columns[0], chunk_bytes)
        ]
        return pa.concat_batches(chunk_results).to_struct_array()

    def apply_udf(*columns: Column | str) -> dict[str, Column]:
        _limit_batch_size(SparkSession.active())
        release_memory()
        result = arrow_udf(process_batch, spark_schema)(*columns)
        return {name: result[name] for name in spark_schema.names}

    return apply_udf


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty Arrow batches and return the columns it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, schema=arrow_schema)
        # The Python worker is reused by other operators, which don't need this one's pooled memory.
        release_memory()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` in their `text` column, never splitting a text."""
    for batch in batches:
        for start, end in _chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Like `iter_text_chunks`, but keep rows with the same `key` in one chunk.

    The input must be sorted by `key`, and the caller must limit the number of rows per key.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts, _ = runs(as_numpy(batch[key]))
        byte_offsets = sizes_to_offsets(
            as_numpy(pc.binary_length(batch["text"]).fill_null(0))
        )
        chunk_starts = group_starts[
            runs(byte_offsets[group_starts] // chunk_bytes)[0]
        ].tolist()
        for start, end in pairwise(chunk_starts):
            yield batch[start:end]
        pending = [batch[chunk_starts[-1] :]]
    yield from pending


def as_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def release_memory() -> None:
    """Release unused memory that Arrow and NumPy retain after a model fit or a partition."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    byte_offsets = sizes_to_offsets(as_numpy(pc.binary_length(texts).fill_null(0)))[:-1]
    return pairwise([0, *runs(byte_offsets // chunk_bytes)[0][1:].tolist(), len(texts)])
