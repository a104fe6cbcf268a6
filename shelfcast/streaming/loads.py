"""Streaming writers for the CSV deliveries and the load log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.session import materialize
from shelfcast.sources import deliveries, load_log
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.warehouse import Tables, Warehouse
from shelfcast.streaming.sink import build_warehouse_writer

RECEIVED_LINES_TABLE = "received_lines"
FILE_STATUS_TABLE = "received_files"
FILE_STATUS_SCHEMA = """
    week_idx bigint, arrived_at timestamp_ntz, batch_id string, source_file string,
    has_header boolean, is_bad boolean"""

LOAD_STATUS_TABLE = "load_status"
LOAD_STATUS_SCHEMA = """
    week_idx bigint, last_loaded_at timestamp_ntz, last_batch_id string, last_status string,
    failed_batches bigint, last_success_at timestamp_ntz"""


def build_deliveries_writer(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that loads each week's latest valid batch into `sales_raw`.

    Lines may arrive out of order, so all are retained by week: a line may precede its header, and
    a late invalid line rejects its batch, which restores the previous one. Each line is validated
    once, as soon as its header is available, and each file's status is stored. A week is reloaded
    only if its latest valid batch changed or received more lines.
    """

    def update_tables(tables: Tables, micro_batch: DataFrame) -> None:
        new_lines = materialize(micro_batch.filter(deliveries.is_known_week()))
        updated_batches = dict(
            new_lines.select("batch_id", "week_idx").distinct().collect()
        )
        if not (weeks := set(updated_batches.values())):
            return
        stored_lines = tables.of_weeks(RECEIVED_LINES_TABLE, weeks)
        file_status = tables.of_weeks(FILE_STATUS_TABLE, weeks)
        # Deduplicate, because a replayed micro-batch contains lines that are already stored.
        tables.replace_weeks(
            RECEIVED_LINES_TABLE, stored_lines.unionByName(new_lines).distinct(), weeks
        )
        tables.replace_weeks(
            FILE_STATUS_TABLE,
            _validate_files(new_lines, stored_lines, file_status),
            weeks,
        )

        previous, current = map(
            _get_latest_valid_batches,
            (file_status, tables.of_weeks(FILE_STATUS_TABLE, weeks)),
        )
        if changed_weeks := [
            w
            for w in weeks
            if current.get(w) != previous.get(w) or current.get(w) in updated_batches
        ]:
            is_current_batch = col("batch_id").isin(list(current.values()))
            lines_to_load = tables.of_weeks(RECEIVED_LINES_TABLE, changed_weeks).filter(
                is_current_batch
            )
            tables.replace_weeks(
                "sales_raw", deliveries.raw_rows(lines_to_load), changed_weeks
            )

    with warehouse.transaction() as tables:
        tables.create("sales_raw", deliveries.RAW_SCHEMA)
        tables.create(RECEIVED_LINES_TABLE, SCHEMAS["delivery_lines"])
        tables.create(FILE_STATUS_TABLE, FILE_STATUS_SCHEMA)
    return build_warehouse_writer(lines, warehouse, "deliveries", update_tables)


def build_load_status_writer(
    log_entries: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that maintains each week's latest load status and failure count.

    The streaming state has one row per week and batch, regardless of how many files the log lists.
    """
    status = col("status")
    batches = (
        load_log.sales_entries(log_entries)
        .groupBy("week_idx", "batch_id")
        .agg(
            F.max(struct("loaded_at", "batch_id", "status")).alias("last"),
            bool_or(status == load_log.FAILED).alias("has_failed"),
            F.max(when(status == load_log.SUCCESS, col("loaded_at"))).alias(
                "succeeded_at"
            ),
        )
    )

    def update_tables(tables: Tables, all_batches: DataFrame) -> None:
        latest_entry = F.max("last")
        weekly_status = all_batches.groupBy("week_idx").agg(
            latest_entry["loaded_at"].alias("last_loaded_at"),
            latest_entry["batch_id"].alias("last_batch_id"),
            latest_entry["status"].alias("last_status"),
            count_if("has_failed").alias("failed_batches"),
            F.max("succeeded_at").alias("last_success_at"),
        )
        tables.replace(LOAD_STATUS_TABLE, weekly_status)

    with warehouse.transaction() as tables:
        tables.create(LOAD_STATUS_TABLE, LOAD_STATUS_SCHEMA)
    return build_warehouse_writer(
        batches, warehouse, LOAD_STATUS_TABLE, update_tables
    ).outputMode("complete")


def _validate_files(
    new_lines: DataFrame, stored_lines: DataFrame, file_status: DataFrame
) -> DataFrame:
    """Validate new lines and those awaiting a header, and return the updated file statuses."""
    pending_lines = stored_lines.join(
        file_status.filter("not has_header"), "source_file", "left_semi"
    )
    lines_to_validate = new_lines.unionByName(pending_lines).unionByName(
        stored_lines.filter("line_no = 0")
    )
    new_status = new_lines.withColumns(
        {"has_header": expr("line_no = 0"), "is_bad": lit(False)}
    )
    return (
        file_status.unionByName(new_status.select(file_status.columns))
        .groupBy("week_idx", "arrived_at", "batch_id", "source_file")
        .agg(
            expr("bool_or(has_header) as has_header"), expr("bool_or(is_bad) as is_bad")
        )
        .join(deliveries.batch_errors(lines_to_validate), "batch_id", "left")
        .withColumn("is_bad", expr("is_bad or error_message is not null"))
        .select(file_status.columns)
    )


def _get_latest_valid_batches(verdicts: DataFrame) -> dict[int, str]:
    """Map each week to the ID of its latest batch with no missing headers or invalid fields."""
    return dict(
        verdicts.groupBy("week_idx", "arrived_at", "batch_id")
        .agg(expr("bool_and(has_header and not is_bad) as is_good"))
        .filter("is_good")
        .groupBy("week_idx")
        .agg(expr("max(struct(arrived_at, batch_id)).batch_id"))
        .collect()
    )
