"""Batch analysis of a stream's watermark, based on the micro-batch recorded for each row.

After each micro-batch, the watermark is the maximum point time so far, truncated to milliseconds,
minus the delay. A point is *late* if it is at or before the watermark set by earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import ceil_to, floor_to
from evenstep.functions.rows import stack_rows
from evenstep.functions.values import is_finite
from evenstep.operators.buckets import aggregate_buckets
from evenstep.operators.grid import Grid
from evenstep.operators.joins import join_lookup
from evenstep.operators.points import get_time_range, to_points
from evenstep.operators.resample import as_window_table, to_runs, window_values
from evenstep.operators.slices import max_before, scan_slices, scan_table
from evenstep.settings import MINUTE_MS, WATERMARK_DELAY_MS, WINDOW_MS
from evenstep.sources.files import materialize


def settled_boundary(
    last_us: int, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> int:
    """Return the end (ms) of the window containing the watermark after a point at ``last_us``."""
    watermark_ms = last_us // 1000 - delay_ms
    return watermark_ms - watermark_ms % size_ms + size_ms


def compute_watermark_progress(
    breakpoints: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return each batch's size, its resulting watermark and the cutoffs for emitting windows."""
    batch_stats = materialize(_summarise_batches(breakpoints, delay_ms), "deliveries")
    closed_us = floor_to(col("next_watermark_us"), size_ms * 1000)
    return _with_watermarks(batch_stats).select(
        "batch_no",
        "row_count",
        "point_count",
        timestamp_micros("next_watermark_us").alias("watermark"),
        timestamp_micros(closed_us).alias("closed_before"),
        timestamp_micros(closed_us + size_ms * 1000).alias("settled_before"),
    )


def _summarise_batches(breakpoints: DataFrame, delay_ms: int) -> DataFrame:
    """Return one row per ``batch_no`` with its counts and the watermark from that batch alone."""
    is_point = is_finite("data")
    max_event_ms = F.max(when(is_point, unix_millis("event_time")))
    return breakpoints.groupBy("batch_no").agg(
        count("*").alias("row_count"),
        count_if(is_point).alias("point_count"),
        ((max_event_ms - delay_ms) * 1000).alias("reached_us"),
    )


def _with_watermarks(batch_stats: DataFrame) -> DataFrame:
    """Add the watermarks before (``watermark_us``) and after (``next_watermark_us``) each batch."""
    scanned = scan_table(
        batch_stats, "batch_no", {"watermark_us": max_before(col("reached_us"))}
    )
    return scanned.withColumn(
        "next_watermark_us", greatest("watermark_us", "reached_us")
    )


def flag_late_arrivals(
    breakpoints: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return points with ``batch_no``, the watermarks before and after it, and a ``late`` flag."""
    watermarks = _with_watermarks(_summarise_batches(breakpoints, delay_ms)).select(
        "batch_no", "watermark_us", "next_watermark_us"
    )
    is_late = coalesce(col("time_us") <= col("watermark_us"), lit(False))
    arrivals = join_lookup(to_points(breakpoints, "batch_no"), watermarks, ["batch_no"])
    return arrivals.withColumn("late", is_late)


def late_points(
    breakpoints: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return late points, flagged ``superseded`` if their series already consumed a newer point."""
    arrivals = flag_late_arrivals(breakpoints, delay_ms)
    time_us = col("time_us")
    late_df = join_lookup(
        arrivals.filter("late"), _get_latest_consumed(arrivals), ["id", "batch_no"]
    )
    return late_df.select(
        "id",
        col("value").alias("data"),
        timestamp_micros(time_us).alias("event_time"),
        "batch_no",
        timestamp_micros("watermark_us").alias("watermark"),
        (col("watermark_us") - time_us).alias("behind_us"),
        coalesce(col("consumed_us") > time_us, lit(False)).alias("superseded"),
    )


def _get_latest_consumed(arrivals: DataFrame) -> DataFrame:
    """Return the latest point time already consumed, for each series and batch with late points.

    A point is consumed once it has arrived and the watermark has reached it. Watermarks never
    decrease, so sorting by that watermark and then by batch puts exactly the consumed points
    before a batch, and a running maximum finds the latest. Watermarks have millisecond
    precision, which bounds the rows per series in each one-minute slice of this timeline.
    """
    consumed_at = greatest(ceil_to(col("time_us"), 1000), "next_watermark_us")
    probed_at = when(col("late"), col("watermark_us"))
    events = stack_rows(
        ["consumes", "due_us"], [(True, consumed_at), (False, probed_at)]
    )
    order = ["due_us", "batch_no", "consumes"]
    timeline = (
        arrivals.select("id", "batch_no", "time_us", events)
        .filter(col("due_us").isNotNull())
        .groupBy("id", *order)
        .agg(F.max(when(col("consumes"), col("time_us"))).alias("point_us"))
        .withColumn("slice", floor_to(col("due_us"), MINUTE_MS * 1000))
    )
    scanned = scan_slices(
        timeline, ["id"], order, {"consumed_us": max_before(col("point_us"))}
    )
    return scanned.filter(~col("consumes")).select("id", "batch_no", "consumed_us")


def compute_late_corrections(arrivals: DataFrame, grid: Grid) -> DataFrame:
    """Recompute the windows that late points can change or add, using all points.

    These are the runs of buckets containing a late point, plus the windows that take their carry
    from those buckets. Series without late points are filtered out before bucketing.
    """
    affected = join_lookup(
        arrivals, arrivals.filter("late").select("id").distinct(), ["id"]
    )
    buckets = aggregate_buckets(
        affected, grid.size_ms, bool_or("late").alias("latest_touched")
    )
    runs = to_runs(buckets, grid).filter(col("latest_touched") | col("carry_touched"))
    carry_only_end = when(~col("latest_touched"), col("bucket_ms") + grid.size_ms)
    changed_runs = runs.withColumn("run_end", least("run_end", carry_only_end))
    return as_window_table(window_values(changed_runs, grid.size_ms), grid.size_ms)


def mark_settled(
    breakpoints: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return rows with a finite reading, flagged ``settled`` if their window is finalised."""
    _, last_us = get_time_range(to_points(breakpoints)) or (0, 0)
    boundary = timestamp_millis(lit(settled_boundary(last_us, size_ms, delay_ms)))
    return breakpoints.filter(is_finite("data")).select(
        "id",
        "data",
        "event_time",
        boundary.alias("boundary"),
        (col("event_time") < boundary).alias("settled"),
    )
