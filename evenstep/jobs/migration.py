"""Migration jobs: backfill an existing deployment's tables or convert them to another format."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    count_if,
    greatest,
    isnotnull,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.functions import col

from evenstep import schemas
from evenstep.functions.epoch import ceil_to, to_millis
from evenstep.functions.values import is_finite
from evenstep.operators.buckets import aggregate_grid_buckets
from evenstep.operators.grid import Grid
from evenstep.operators.joins import join_lookup
from evenstep.operators.lateness import settled_boundary
from evenstep.operators.points import get_time_range, to_points
from evenstep.operators.resample import as_window_table, to_runs, window_values
from evenstep.quality.windows import QualityError
from evenstep.settings import WATERMARK_DELAY_MS, WINDOW_MS
from evenstep.sources.commits import staged
from evenstep.sources.files import FileSystem
from evenstep.sources.tables import (
    read_with_stored_schema,
    open_table,
    normalize_column_name,
    read_table,
    validate_format,
    write_table,
)
from evenstep.streaming.destination import SINK_METADATA_DIR


def backfill_missing_windows(
    spark: SparkSession,
    breakpoints_path: str,
    windows_path: str,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    table_format: str = "parquet",
) -> DataFrame:
    """Append ``missing_windows`` to a window table using its schema, and return the full table.

    The job is idempotent. Columns that exist only in the target table are null in the new rows.
    """
    if FileSystem(spark, windows_path).exists(f"{windows_path}/{SINK_METADATA_DIR}"):
        raise ValueError(
            f"readers of {windows_path} see only what its stream wrote; copy it first"
        )
    target_df = read_with_stored_schema(spark, windows_path, table_format)
    missing_df = missing_windows(
        open_table(spark, breakpoints_path, schemas.BREAKPOINTS, table_format),
        open_table(spark, windows_path, schemas.WINDOWS, table_format),
        size_ms,
        delay_ms,
    )
    source_cols = {
        normalize_column_name(name): col(name) for name in missing_df.columns
    } | {"info": lit("takeover")}
    output_cols = (
        source_cols.get(normalize_column_name(field.name), lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in target_df.schema
    )
    partition_cols = [
        segment.partition("=")[0]
        for segment in _first_partition_path(spark, windows_path)
    ]
    return write_table(
        missing_df.select(*output_cols),
        windows_path,
        partition_cols,
        table_format,
        "append",
    )


def missing_windows(
    breakpoints: DataFrame, windows: DataFrame, size_ms: int, delay_ms: int
) -> DataFrame:
    """Return each series' windows from the end of its stored ones through the watermark's window."""
    points = to_points(breakpoints)
    grid = Grid.empty(breakpoints.sparkSession, size_ms)
    if time_range := get_time_range(points):
        grid = grid.holding(
            time_range[0] // 1000,
            settled_boundary(time_range[1], size_ms, delay_ms) - 1,
        )
    end_ms = to_millis(ceil_to(unix_micros("window_start"), 1000)) + col("window_size")
    resume_times = windows.groupBy("id").agg(
        ceil_to(F.max(end_ms), size_ms).alias("resume_ms")
    )
    runs = join_lookup(
        to_runs(aggregate_grid_buckets(points, grid), grid),
        resume_times,
        ["id"],
        "left",
    )
    missing_runs = runs.withColumn("run_start", greatest("run_start", "resume_ms"))
    return as_window_table(window_values(missing_runs, size_ms), size_ms)


def migrate(
    tables: Mapping[str, DataFrame], output_dir: str, table_format: str
) -> dict[str, DataFrame]:
    """Copy tables to ``<output_dir>/<name>`` in the given format and return the copies.

    Existing copies are replaced only after all new ones are staged and match their source exactly.
    """
    for df in tables.values():
        validate_format(df, table_format)
    with ExitStack() as stack:
        for name, df in tables.items():
            staged_df = stack.enter_context(
                staged(df, f"{output_dir}/{name}", table_format)
            )
            if not _have_same_rows(df, staged_df):
                raise QualityError(
                    f"{table_format} does not keep the rows of {name} as they are"
                )
    return {
        name: read_table(
            df.sparkSession, f"{output_dir}/{name}", df.schema.toDDL(), table_format
        )
        for name, df in tables.items()
    }


def profile_tables(
    breakpoints: DataFrame,
    stored_windows: DataFrame,
    saved_state: DataFrame,
    table_format: str,
) -> DataFrame:
    """Return row, reading and invalid-value counts and value and time ranges per table and series."""

    def to_reading(time_col: str, value_col: str) -> Column:
        return struct(
            col(time_col).alias("event_time"),
            col(value_col).cast("double").alias("value"),
        )

    def profile_table(name: str, df: DataFrame, readings: Column) -> DataFrame:
        has_reading = isnotnull("reading")
        event_time = col("reading.event_time")
        value = col("reading.value")
        exploded_df = df.select("id", posexplode(readings).alias("place", "reading"))
        group_cols = (
            lit(name).alias("table_name"),
            "id",
            lit(table_format).alias("table_format"),
        )
        return exploded_df.groupBy(*group_cols).agg(
            count_if(col("place") == 0).alias("row_count"),
            count_if(has_reading).alias("reading_count"),
            count_if(has_reading & value.isNull()).alias("null_count"),
            count_if(~is_finite(value)).alias("not_finite_count"),
            F.min(when(is_finite(value), value)).alias("min_value"),
            F.max(when(is_finite(value), value)).alias("max_value"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )

    profiles = (
        profile_table(
            "breakpoints", breakpoints, array(to_reading("event_time", "data"))
        ),
        profile_table(
            "stored_windows", stored_windows, array(to_reading("window_start", "value"))
        ),
        profile_table(
            "saved_state", saved_state, array_append("data_buffer", col("last_before"))
        ),
    )
    return reduce(DataFrame.unionByName, profiles)


def _have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    row = struct("*").alias("row")
    signed_df = left_df.select(row, lit(1).alias("sign")).union(
        right_df.select(row, lit(-1))
    )
    return (
        signed_df.groupBy("row")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    )


def _first_partition_path(spark: SparkSession, path: str) -> list[str]:
    """Return the ``column=value`` path segments of a table's first partition."""
    fs, segments = FileSystem(spark, path), []
    while partition_dirs := [
        name for name in fs.names("/".join([path, *segments])) if "=" in name
    ]:
        segments.append(partition_dirs[0])
    return segments
