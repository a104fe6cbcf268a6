"""Full refresh of the tables delivered as snapshots: calendar, prices and store closures."""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from shelfcast.functions.days import timestamp_ntz_literal, utc_now
from shelfcast.sources import load_log
from shelfcast.sources.tables import SCHEMAS, create_local_df
from shelfcast.sources.typed_csv import read_typed_csv
from shelfcast.sources.warehouse import Tables, Warehouse

FLOW_NAME = "static_refresh"

# Without these columns, a table would load unusable rows and produce nulls in downstream joins.
REQUIRED_COLUMNS = {
    "calendar": ("date", "d", "wm_yr_wk"),
    "sell_prices": ("store_id", "item_id", "wm_yr_wk", "sell_price"),
    "store_closures": ("store_id", "date"),
}


class LoadFailure(RuntimeError):
    """Raised when a file fails to load. The target table is left unchanged."""


def refresh_tables(warehouse: Warehouse, source_paths: Mapping[str, str]) -> str:
    """Overwrite each table from its CSV file or directory, and return the run's batch ID.

    Each table is committed atomically with its SUCCESS log entry. A table that fails is logged as
    FAILED and left unchanged; the remaining tables are still loaded before `LoadFailure` is raised.
    """
    batch_id = uuid.uuid4().hex
    loaded_at = utc_now()

    def build_log_entry(
        table: str, row_count: int, status: str, error: str | None = None
    ) -> DataFrame:
        row = (
            batch_id,
            FLOW_NAME,
            None,
            row_count,
            status,
            table.upper(),
            error,
            loaded_at,
            source_paths[table],
        )
        return create_local_df(warehouse.spark, [row], SCHEMAS["load_log"])

    with warehouse.transaction() as tables:
        for table in (*source_paths, "load_log"):
            tables.create(table, SCHEMAS[table])

    errors = {}
    for table, path in source_paths.items():
        try:
            with warehouse.transaction() as tables:
                row_count = _load_table(tables, table, path, batch_id, loaded_at)
                tables.append(
                    "load_log", build_log_entry(table, row_count, load_log.SUCCESS)
                )
        except Exception as error:
            errors[table] = load_log.message(error)
            with warehouse.transaction() as tables:
                tables.append(
                    "load_log",
                    build_log_entry(table, 0, load_log.FAILED, errors[table]),
                )
    if errors:
        raise LoadFailure(
            "; ".join(f"{table}: {error}" for table, error in errors.items())
        )
    return batch_id


def _load_table(
    tables: Tables, table: str, path: str, batch_id: str, loaded_at: datetime
) -> int:
    """Write, count and validate the rows in one pass. An exception prevents the commit."""
    target_schema = StructType.fromDDL(SCHEMAS[table])
    source_schema = StructType(
        [field for field in target_schema if not field.name.startswith("_")]
    )
    observation = Observation()
    source_df = (
        read_typed_csv(tables.spark, path, source_schema, REQUIRED_COLUMNS[table])
        .observe(
            observation, count("*").alias("rows"), F.min("_misfit").alias("misfit")
        )
        .withColumns(
            {"_batch_id": lit(batch_id), "_loaded_at": timestamp_ntz_literal(loaded_at)}
        )
    )
    tables.replace(table, source_df.select(target_schema.names))
    if observation.get["misfit"]:
        raise LoadFailure(observation.get["misfit"])
    return observation.get["rows"]
