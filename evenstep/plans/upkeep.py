"""Data quality, maintenance and tuning queries for the tables of a running system."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.functions import col

from evenstep.functions.epoch import utc_date
from evenstep.jobs import maintenance, migration
from evenstep.operators import lateness
from evenstep.operators.grid import Grid
from evenstep.operators.resample import as_window_table, resample_points
from evenstep.plans.data import DataFolder
from evenstep.quality import inputs, provenance, state, tuning, windows
from evenstep.sources.files import work_folder
from evenstep.sources.tables import to_camel_case_columns, write_table

CANDIDATE_DELAYS_S = (0, 5, 30, 60, 120, 300)
CANDIDATE_SIZES_MS = (100, 1_000, 5_000, 20_000, 60_000)
ID_BUCKETS = 8
RETENTION_CUTOFF_MS = int(datetime(2025, 3, 15, tzinfo=UTC).timestamp()) * 1000


def sanity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the window table for NaN values, nulls and duplicate windows.

    Returns one row per check with its violation count. Any violation fails the ``check`` command.
    """
    return windows.sanity_report(DataFolder(spark, data_dir).stored_windows())


def dq_nan_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per stored series and report their time range."""
    return windows.count_invalid_values(DataFolder(spark, data_dir).stored_windows())


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate windows and report whether their values conflict."""
    return windows.find_duplicate_windows(DataFolder(spark, data_dir).stored_windows())


def dq_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unevenly spaced windows: those that follow a gap, overlap or are off the grid."""
    return windows.find_spacing_violations(DataFolder(spark, data_dir).stored_windows())


def dq_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw series for data quality issues that would distort its windows.

    Counts null and non-finite readings, duplicates, timestamps with conflicting values, and points
    that arrived out of order.
    """
    return inputs.profile_input_series(DataFolder(spark, data_dir).breakpoints())


def dq_state_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies within the saved state, or between it and the window table.

    Run this before resuming: each row is a violation that would lose or duplicate windows.
    """
    data = DataFolder(spark, data_dir)
    return state.find_state_violations(data.saved_state(), data.stored_windows())


def provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calls that emitted the stored windows and check their output for completeness.

    A call is complete if its distinct window count matches the time span in its label.
    """
    return provenance.audit_calls(DataFolder(spark, data_dir).stored_windows())


def repair_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the window table so that it passes the checks, without using the source readings.

    Invalid rows are quarantined, duplicates are merged by keeping the maximum value, and gaps are
    forward-filled. The ``repair`` column records the action taken for each window.
    """
    work_dir = work_folder(spark, "repair")
    stored_windows = DataFolder(spark, data_dir).stored_windows()
    return maintenance.repair(
        stored_windows, f"{work_dir}/windows", f"{work_dir}/quarantine"
    )


def rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a working copy of the window table with recomputed windows.

    The new table must pass the checks first. Returns a summary per series and UTC day.
    """
    data = DataFolder(spark, data_dir)
    path = f"{work_folder(spark, 'rebuild')}/windows"
    data.stored_windows().write.parquet(path)
    rebuilt = maintenance.rebuild(data.breakpoints(), path)
    return rebuilt.groupBy("id", utc_date("window_start").alias("window_date")).agg(
        count("*").alias("window_count"),
        F.min("window_start").alias("first_start"),
        F.max("window_start").alias("last_start"),
        avg("value").alias("mean_value"),
    )


def compact_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the breakpoint table for faster reads, partitioned by UTC day and sorted by series."""
    breakpoints = DataFolder(spark, data_dir).breakpoints()
    return maintenance.compact(
        breakpoints, "event_time", work_folder(spark, "compacted")
    )


def retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows before ``RETENTION_CUTOFF_MS`` from a working copy of the breakpoint table.

    Each series keeps its last point before the cutoff, so later windows are unchanged and idle
    series are not dropped.
    """
    path = f"{work_folder(spark, 'retention')}/breakpoints"
    working_copy = write_table(DataFolder(spark, data_dir).breakpoints(), path)
    return maintenance.expire(working_copy, path, RETENTION_CUTOFF_MS)


def takeover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the window table, using working copies with camelCase column names.

    There is no saved state, so each series resumes from the end of its stored windows.
    """
    data = DataFolder(spark, data_dir)
    work_dir = work_folder(spark, "takeover")
    paths = f"{work_dir}/breakpoints", f"{work_dir}/windows"
    tables = (
        data.breakpoints().select("id", "data", "event_time"),
        data.stored_windows(),
    )
    for table, path in zip(tables, paths):
        write_table(to_camel_case_columns(table), path)
    return migration.backfill_missing_windows(spark, *paths)


def migrate_format_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the breakpoint, window and state tables to ORC and profile the copies per series."""
    data = DataFolder(spark, data_dir)
    table_format = "orc"
    tables = {
        "breakpoints": data.breakpoints(),
        "stored_windows": data.stored_windows(),
        "saved_state": data.saved_state(),
    }
    migrated_tables = migration.migrate(
        tables, work_folder(spark, "migrated"), table_format
    )
    return migration.profile_tables(**migrated_tables, table_format=table_format)


def closed_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark after each batch and the boundary up to which windows can be emitted."""
    return lateness.compute_watermark_progress(
        DataFolder(spark, data_dir).breakpoints()
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that arrived behind the watermark and how late they were.

    A point is ``superseded`` if a newer one was already consumed, so it cannot be carried forward.
    """
    return lateness.late_points(DataFolder(spark, data_dir).breakpoints())


def split_at_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write settled and pending points to separate partitions, so settled ones can be archived."""
    flagged = lateness.mark_settled(DataFolder(spark, data_dir).breakpoints())
    return write_table(flagged, work_folder(spark, "split"), partition_by="settled")


def late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a window table from the on-time points, then merge the late arrivals into it.

    A late point also updates the windows it is carried forward into. ``old_value`` holds the value
    before the merge and is null for new windows.
    """
    data = DataFolder(spark, data_dir)
    path = f"{work_folder(spark, 'late-merge')}/windows"
    arrivals = lateness.flag_late_arrivals(data.breakpoints())
    grid = Grid.covering(data.points())
    on_time = resample_points(arrivals.filter(~col("late")), grid)
    table = as_window_table(on_time, grid.size_ms, col("value").alias("old_value"))
    target = write_table(
        maintenance.with_partition_columns(table, ID_BUCKETS),
        path,
        maintenance.PARTITIONS,
    )
    merged = maintenance.merge_late_arrivals(target, path, arrivals, grid, ID_BUCKETS)
    return merged.drop(*maintenance.PARTITIONS)


def watermark_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late points and affected series and windows for each of ``CANDIDATE_DELAYS_S``."""
    return tuning.evaluate_watermark_delays(
        DataFolder(spark, data_dir).breakpoints(), CANDIDATE_DELAYS_S
    )


def window_size_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the output row count and resampling error for each of ``CANDIDATE_SIZES_MS``."""
    return tuning.evaluate_window_sizes(
        DataFolder(spark, data_dir).points(), CANDIDATE_SIZES_MS
    )


def fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each resampled series is observed and how much is forward-filled."""
    return inputs.compute_fill_coverage(DataFolder(spark, data_dir).points())


def gap_mask_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the forward-fill error per series during a simulated outage.

    Points within the periodic outage are masked and compared with the forward-filled value.
    """
    return inputs.compute_outage_error(DataFolder(spark, data_dir).points())
