"""CSV reader that matches columns by header name and casts them to a declared schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when
from pyspark.sql.types import DataType, DateType, DecimalType, StructType

# Match a line that ends inside a quoted field: any complete fields, then an unclosed quote.
_QUOTED_PREFIX_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, required: Iterable[str]
) -> DataFrame:
    """Read CSV files into `schema`, matching columns by name regardless of case and order.

    Adds `_source_file`, the file path, and `_misfit`, an error message for the row's first value
    that fails type validation. Unknown columns are ignored and empty fields become null. A missing
    column is also null, unless it is `required`, which fails the read, as do mismatched headers.

    Large files are split across tasks unless a quoted field contains a line break. A parallel scan
    checks for that first, and the non-splittable multiline mode is used only if it finds one.
    """
    multi_line = (
        not spark.read.text(path)
        .filter(col("value").rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    quoted_names = {
        name.lower(): "`" + name.replace("`", "``") + "`" for name in raw_df.columns
    }
    if missing := [name for name in required if name not in quoted_names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")

    typed_cols, type_errors = [], []
    for field in schema:
        raw_col = expr(f"nullif({quoted_names.get(field.name, 'string(null)')}, '')")
        typed_cols.append(raw_col.try_cast(field.dataType).alias(field.name))
        message = concat(
            lit(f"{field.name} is not a {field.dataType.simpleString()}: "), raw_col
        )
        type_errors.append(when(~_conforms_to_type(raw_col, field.dataType), message))
    return raw_df.select(
        *typed_cols,
        col("_metadata.file_path").alias("_source_file"),
        coalesce(*type_errors).alias("_misfit"),
    )


def _conforms_to_type(raw_col: Column, data_type: DataType) -> Column:
    """Stricter than a cast, which would drop a price's third decimal or complete a bare year."""
    typed_col = raw_col.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return typed_col.isNotNull() & (typed_col == raw_col.try_cast("decimal(38,18)"))
    if isinstance(data_type, DateType):
        return typed_col.isNotNull() & (typed_col.cast("string") == raw_col)
    return typed_col.isNotNull()
