"""Shared streaming sink that runs one warehouse transaction per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.warehouse import Tables, Warehouse


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    update_tables: Callable[[Tables, DataFrame], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that applies `update_tables` to each micro-batch.

    Spark may replay the last micro-batch after a restart, so `update_tables` must be
    idempotent.
    """

    def process_batch(micro_batch: DataFrame, _: int) -> None:
        with warehouse.transaction() as tables:
            update_tables(tables, micro_batch)

    checkpoint_path = f"{warehouse.root}/_streams/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
