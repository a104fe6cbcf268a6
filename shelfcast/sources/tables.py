"""Input table schemas, and readers for tables stored in a directory as NAME.parquet."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.domain import ID_COLUMNS, WINDOW_DAYS

# Maximum files per micro-batch, so that a backlog is processed in checkpointed increments.
FILES_PER_TRIGGER = 256

FORECAST_COLUMNS = tuple(f"f{step}" for step in range(1, WINDOW_DAYS + 1))

_CODES_DDL = ", ".join(f"{column} string" for column in ID_COLUMNS)
_FORECASTS_DDL = ", ".join(f"{column} decimal(9,3)" for column in FORECAST_COLUMNS)
_LINEAGE_DDL = "_source_file string, _batch_id string, _loaded_at timestamp_ntz"

SCHEMAS = {
    "sales_raw": f"""
        {_CODES_DDL}, cells array<struct<name: string, units: bigint>>, week_idx bigint,
        _source_file string, _source_row bigint, _batch_id string, _loaded_at timestamp_ntz""",
    "delivery_lines": """
        source_file string, line_no bigint, line string,
        batch_id string, week_idx bigint, arrived_at timestamp_ntz""",
    "sell_prices": f"""
        store_id string, item_id string, wm_yr_wk bigint, sell_price decimal(10,2), {_LINEAGE_DDL}""",
    "calendar": f"""
        date date, wm_yr_wk bigint, weekday string, wday bigint, month bigint, year bigint,
        d string, event_name_1 string, event_type_1 string, event_name_2 string,
        event_type_2 string, snap_ca bigint, snap_tx bigint, snap_wi bigint, {_LINEAGE_DDL}""",
    "store_closures": "store_id string, date date, units bigint, reason string",
    "load_log": """
        batch_id string, flow_id string, week_idx bigint, rows_loaded bigint, status string,
        table_name string, error_message string, loaded_at timestamp_ntz, source_file string""",
    "earlier_release": f"{_CODES_DDL}, units array<bigint>",
    "submitted_forecasts": f"""
        submission_id bigint, model string, first_day bigint, item_id string, store_id string,
        {_FORECASTS_DDL}, submitted_at timestamp_ntz""",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    # By default the source skips files a week older than the newest, which would drop late data.
    reader = reader.option("maxFileAge", "36500d")
    # The source accepts a single file only if its path is a glob pattern, hence the braces.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
