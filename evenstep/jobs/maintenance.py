"""Batch jobs for table import, incremental loads, upserts, repair, retention and compaction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    isnull,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    timestamp_millis,
    unix_micros,
    xxhash64,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import utc_date
from evenstep.functions.values import is_finite
from evenstep.operators.binding import ACCEPTED_VERDICTS, Binding
from evenstep.operators.grid import Grid
from evenstep.operators.incremental import Increment
from evenstep.operators.joins import upsert
from evenstep.operators.lateness import compute_late_corrections
from evenstep.operators.resample import resample
from evenstep.quality.repair import with_rejection_reason, repair_windows
from evenstep.quality.windows import require_even, require_sane
from evenstep.session import configured, get_partition_count
from evenstep.settings import PARTITION_ROWS, WATERMARK_DELAY_MS, WINDOW_MS
from evenstep.sources.commits import AppendTable, VersionedTable, replace_table
from evenstep.sources.files import WorkTables
from evenstep.sources.tables import (
    to_camel_case_columns,
    normalize_column_name,
    write_table,
)

PARTITIONS = ["date", "id_bucket"]

# Lets a join skip the shuffle when its inputs are co-partitioned on a subset of the join keys.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def import_table(
    source_df: DataFrame,
    binding: Binding,
    breakpoints_path: str,
    quarantine_path: str,
    *passthrough_cols: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Write an external table's valid rows as breakpoints and quarantine the rest.

    Returns all rows with their verdict. ``passthrough_cols`` help trace rejected rows to the source.
    """
    validated_df = binding.validate(source_df, *passthrough_cols)
    is_accepted = col("verdict").isin(*ACCEPTED_VERDICTS)
    valid_df = validated_df.filter(is_accepted).select("id", "data", "event_time")
    write_table(valid_df, breakpoints_path, table_format=table_format)
    write_table(
        validated_df.filter(~is_accepted), quarantine_path, table_format=table_format
    )
    return validated_df


def run_increment(
    batch_df: DataFrame,
    number: int,
    state_table: VersionedTable,
    windows: AppendTable,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> None:
    """Append the windows for batch ``number``, then publish the updated state.

    Each run reads the preceding version of the flat state, so it is safe to retry after any failure.
    """
    versions = state_table.numbers()
    if number not in versions and number < max(versions, default=number):
        raise ValueError(
            f"delivery {number} comes too late: the state is at {max(versions)}"
        )
    increment = Increment(state_table.read(before=number), batch_df, size_ms, delay_ms)
    windows.append(increment.windows(), number)
    state_table.publish(increment.next_state(), number)


def rebuild(
    breakpoints: DataFrame,
    windows_path: str,
    size_ms: int = WINDOW_MS,
    table_format: str = "parquet",
    camel_case: bool = False,
) -> DataFrame:
    """Recompute all windows and replace the window table if they pass the quality checks."""
    windows = resample(breakpoints, size_ms)

    def validate(staged_df: DataFrame) -> None:
        require_sane(staged_df.toDF(*windows.columns))

    output_df = to_camel_case_columns(windows) if camel_case else windows
    return replace_table(output_df, windows_path, validate, table_format)


def with_partition_columns(windows: DataFrame, id_buckets: int) -> DataFrame:
    """Add the ``PARTITIONS`` columns (UTC date and series hash bucket) and rebalance for writing."""
    partition_cols = {
        "date": utc_date("window_start"),
        "id_bucket": pmod(xxhash64("id"), id_buckets),
    }
    return windows.withColumns(partition_cols).hint("rebalance", *PARTITIONS)


def merge_late_arrivals(
    windows: DataFrame,
    windows_path: str,
    arrivals: DataFrame,
    grid: Grid,
    id_buckets: int,
) -> DataFrame:
    """Upsert corrections for the late points in ``arrivals`` into a Parquet window table.

    The table must use the layout from ``with_partition_columns``. Only partitions with an affected
    window are read and overwritten. If a merge fails midway, rerun it to complete it. Windows are
    shuffled once: each partition is split by series into parts of bounded size, and each part is
    upserted and written by the same task.
    """
    spark = windows.sparkSession
    partition_key = concat_ws("/", *PARTITIONS)
    with WorkTables(spark, "corrections") as work:
        corrections = work.store(
            with_partition_columns(compute_late_corrections(arrivals, grid), id_buckets)
        )
        affected_partitions = [
            name for (name,) in corrections.select(partition_key).distinct().collect()
        ]
        target_df = windows.filter(partition_key.isin(affected_partitions))
        row_counts = (
            target_df.groupBy(*PARTITIONS)
            .count()
            .union(corrections.groupBy(*PARTITIONS).count())
        )
        total_rows, max_rows = row_counts.agg(F.sum("count"), F.max("count")).first()
        series_part = pmod(
            F.hash("id"), math.ceil((max_rows or 1) / PARTITION_ROWS.get(spark))
        )
        shuffle_keys = [*PARTITIONS, "series_part"]
        num_partitions = get_partition_count(spark, total_rows or 0)
        target_df, updates_df = (
            df.withColumn("series_part", series_part).repartition(
                num_partitions, *shuffle_keys
            )
            for df in (target_df, corrections)
        )
        merged_df = upsert(
            target_df, updates_df, ["id", "window_start", *shuffle_keys]
        ).drop("series_part")
        with configured(spark, _JOIN_IN_PLACE):
            return replace_table(merged_df, windows_path, partition_by=PARTITIONS)


def repair(
    windows: DataFrame,
    repaired_path: str,
    quarantine_path: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Quarantine a window table's invalid rows and write a repaired table that passes all checks."""
    rejected_df = with_rejection_reason(windows).filter(col("reason").isNotNull())
    write_table(rejected_df, quarantine_path, table_format=table_format)
    return replace_table(
        repair_windows(windows), repaired_path, require_even, table_format
    )


def apply_retention(breakpoints: DataFrame, cutoff_ms: int) -> DataFrame:
    """Drop rows before ``cutoff_ms``, except each series' latest one, needed for forward fill.

    Timestamp ties are broken by the highest value, then by the other columns in ascending order.
    """
    time_col = next(
        name
        for name in breakpoints.columns
        if normalize_column_name(name) == "eventtime"
    )
    is_expired = col(time_col) < timestamp_millis(lit(cutoff_ms))
    other_cols = [
        name for name in breakpoints.columns if name not in ("id", "data", time_col)
    ]
    sort_key = struct(-unix_micros(time_col), -col("data"), *other_cols)
    latest_expired_df = (
        breakpoints.filter(is_expired & is_finite("data"))
        .groupBy("id")
        .agg(min_by(struct("*"), sort_key).alias("row"))
    )
    return breakpoints.filter(~is_expired | isnull(time_col)).unionByName(
        latest_expired_df.select("row.*")
    )


def expire(
    breakpoints: DataFrame, path: str, cutoff_ms: int, table_format: str = "parquet"
) -> DataFrame:
    """Replace the breakpoint table at ``path`` with the result of ``apply_retention``.

    Window values at or after the cutoff are unaffected. Not safe with concurrent appends.
    """
    return replace_table(
        apply_retention(breakpoints, cutoff_ms), path, table_format=table_format
    )


def compact(
    df: DataFrame, time_col: str, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Compact the small files written by a stream into a read-optimized copy.

    The output is partitioned by UTC ``date`` and sorted by series and time, so filters on any of
    these columns can skip most of the data.
    """
    sort_cols = ["date", "id", time_col]
    # Use the source partition id as the last range key so that even duplicate rows can be split.
    keyed_df = df.withColumns(
        {"date": utc_date(time_col), "source": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(*sort_cols, "source").drop("source")
    return write_table(
        partitioned_df.sortWithinPartitions(sort_cols), path, "date", table_format
    )
