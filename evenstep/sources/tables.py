"""Read and write tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import AtomicType, StructType

from evenstep.settings import TICKS_PER_SECOND

Scan = Callable[[SparkSession, str, str, str], DataFrame]

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}
_LOSSLESS_CSV_OPTIONS = {
    "multiLine": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TEXT_FORMATS = ("json", "csv")

# Formats that accept a schema on read, with the options needed for a lossless round trip.
# Table formats such as Delta manage their own schema.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": _LOSSLESS_TIMESTAMP_OPTIONS,
    "csv": _LOSSLESS_TIMESTAMP_OPTIONS | _LOSSLESS_CSV_OPTIONS,
}


def read_table(
    spark: SparkSession, path: str, schema: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table. If a stream is appending to it, only committed appends are visible."""
    return _load(spark.read, path, schema, table_format)


def stream_table(
    spark: SparkSession, path: str, schema: str, table_format: str = "parquet"
) -> DataFrame:
    """Read an append-only table as a stream.

    Each micro-batch reads all new files. Splitting an append across micro-batches would advance the
    watermark past that append's remaining rows.
    """
    return _load(spark.readStream, path, schema, table_format)


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    table_format: str,
) -> DataFrame:
    if table_format in FILE_FORMATS:
        return reader.load(
            path, format=table_format, schema=schema, **FILE_FORMATS[table_format]
        )
    return reader.load(path, format=table_format).to(StructType.fromDDL(schema))


def open_table(
    spark: SparkSession,
    path: str,
    schema: str,
    table_format: str = "parquet",
    scan: Scan = read_table,
) -> DataFrame:
    """Read a table that may have been written externally, after validating it against ``schema``.

    A missing column raises ``ValueError`` instead of being read as nulls. Column matching ignores
    case and underscores, so ``eventTime`` is read as ``event_time``. Text formats and empty folders
    skip validation because they have no stored schema.
    """
    if table_format in _TEXT_FORMATS or _is_empty_table(
        spark, path, schema, table_format
    ):
        return scan(spark, path, schema, table_format)
    stored_fields = {
        normalize_column_name(field.name): field
        for field in spark.read.load(path, table_format).schema
    }
    expected = StructType.fromDDL(schema)
    matched = StructType()
    for field in expected:
        match = stored_fields.get(normalize_column_name(field.name))
        if (
            match is None
            or match.dataType.simpleString() != field.dataType.simpleString()
        ):
            raise ValueError(f"{path} has no column {field.simpleString()}")
        matched.add(match)
    return (
        scan(spark, path, matched.toDDL(), table_format)
        .select(matched.names)
        .toDF(*expected.names)
    )


def read_with_stored_schema(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table using its stored schema. Text formats have none and are rejected."""
    if table_format in _TEXT_FORMATS:
        raise ValueError(
            f"{path} needs a format that stores its schema, not {table_format}"
        )
    return spark.read.load(path, table_format)


def _is_empty_table(
    spark: SparkSession, path: str, schema: str, table_format: str
) -> bool:
    return (
        table_format in FILE_FORMATS
        and read_table(spark, path, schema, table_format).isEmpty()
    )


def to_camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to camelCase, for example ``window_start`` to ``windowStart``."""
    name_parts = (name.partition("_") for name in df.columns)
    return df.toDF(
        *(first + rest.title().replace("_", "") for first, _, rest in name_parts)
    )


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and remove underscores so that it matches across naming styles."""
    return name.replace("_", "").lower()


def read_tick_stream(
    spark: SparkSession, ticks_per_second: int = TICKS_PER_SECOND
) -> DataFrame:
    """Return an unbounded stream of wall-clock ticks from Spark's rate source."""
    rate = (
        spark.readStream.format("rate").option("rowsPerSecond", ticks_per_second).load()
    )
    return rate.select(
        rate["value"].alias("counter"), rate["timestamp"].alias("tick_time")
    )


def validate_format(df: DataFrame, table_format: str) -> None:
    """Raise ``ValueError`` if the format is not installed or cannot store the columns of ``df``."""
    is_flat = all(isinstance(field.dataType, AtomicType) for field in df.schema)
    if table_format == "csv" and not is_flat:
        raise ValueError("the format csv cannot hold nested columns")
    if table_format not in FILE_FORMATS:
        spark = df.sparkSession
        data_source = spark._jvm.org.apache.spark.sql.execution.datasources.DataSource
        try:
            data_source.lookupDataSource(
                table_format, spark._jsparkSession.sessionState().conf()
            )
        except (Py4JJavaError, PySparkException) as error:
            raise ValueError(f"the format {table_format} is not installed") from error


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    table_format: str = "parquet",
    mode: str = "errorifexists",
) -> DataFrame:
    """Write a table and return a DataFrame that reads it. By default, fail if the path exists."""
    validate_format(df, table_format)
    df.write.save(
        path, table_format, mode, partition_by, **FILE_FORMATS.get(table_format, {})
    )
    written_df = read_table(df.sparkSession, path, df.schema.toDDL(), table_format)
    return written_df.select(*df.columns) if partition_by else written_df


def print_schema(title: str, df: DataFrame) -> None:
    """Print a DataFrame's schema under a heading."""
    print(f"Schema of {title}:")
    df.printSchema()
