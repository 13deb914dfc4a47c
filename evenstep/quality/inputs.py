"""Profile raw series for data quality issues and measure forward-fill coverage and error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import floor_div, quotient
from evenstep.functions.ordering import PointOrder
from evenstep.functions.values import in_outage, is_finite, sum_or_zero
from evenstep.operators.buckets import bucket_aggregates, aggregate_buckets
from evenstep.operators.grid import Grid
from evenstep.operators.joins import join_lookup
from evenstep.operators.points import to_points
from evenstep.operators.resample import to_runs
from evenstep.operators.slices import Slicing, max_before, min_after, scan_slices
from evenstep.settings import BLOCK_WINDOWS, CYCLE_MS, OUTAGE_MS, WINDOW_MS


def profile_input_series(breakpoints: DataFrame) -> DataFrame:
    """Count null, non-finite, duplicate, conflicting and out-of-order readings per series."""
    reading_counts = breakpoints.groupBy("id").agg(
        count("*").alias("row_count"),
        count_if(isnull("data")).alias("null_count"),
        count_if(~is_finite("data")).alias("not_finite_count"),
        count_if(is_finite("data")).alias("point_count"),
    )
    issue_counts = _count_point_issues(to_points(breakpoints, "ingest_time"))
    return reading_counts.join(issue_counts.hint("merge"), "id", "left").fillna(0)


def _count_point_issues(points: DataFrame) -> DataFrame:
    """Count duplicates, conflicts and out-of-order points in one reverse scan of each series."""
    slicing = Slicing.measure(points)
    copies = col("copies")
    if slicing.has_flood:
        point_counts = points.groupBy(points.columns).agg(count("*").alias("copies"))
    else:
        point_counts = points.withColumn("copies", lit(1))
    newest_first = Window.partitionBy(*slicing.group_keys).orderBy(
        desc("time_us"), "value"
    )
    same_timestamp = lag("time_us").over(newest_first).eqNullSafe(col("time_us"))
    is_duplicate = same_timestamp & (lag("value").over(newest_first) == col("value"))
    flagged = slicing.spread(slicing.assign(point_counts)).withColumns(
        {"is_repeat": is_duplicate, "conflicts": same_timestamp & ~is_duplicate}
    )
    scanned = slicing.scan(
        points, {"overtaken_at": min_after(col("ingest_time"))}, arranged=flagged
    )
    is_out_of_order = col("overtaken_at") < col("ingest_time")
    return scanned.groupBy("id").agg(
        F.sum(when(col("is_repeat"), copies).otherwise(copies - 1)).alias(
            "repeated_points"
        ),
        count_distinct(when(col("conflicts"), col("time_us"))).alias(
            "conflicting_instants"
        ),
        sum_or_zero(when(is_out_of_order, copies)).alias("out_of_order"),
    )


def compute_fill_coverage(points: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Summarize observed and forward-filled windows per series without generating window rows."""
    runs = to_runs(aggregate_buckets(points, size_ms), Grid.covering(points, size_ms))
    bucket_ms = col("bucket_ms")
    start = col("run_start")
    end = col("run_end")
    window_count = quotient(F.sum(end - start), size_ms)
    observed_count = count_if(start == bucket_ms)
    return runs.groupBy("id").agg(
        window_count.alias("window_count"),
        observed_count.alias("observed_windows"),
        ((window_count - observed_count) / window_count).alias("filled_share"),
        (quotient(F.max(end - bucket_ms), size_ms) - 1).alias("longest_fill"),
        (quotient(F.max(end) - F.max(bucket_ms), size_ms) - 1).alias("trailing_fill"),
    )


def compute_outage_error(
    points: DataFrame, cycle_ms: int = CYCLE_MS, outage_ms: int = OUTAGE_MS
) -> DataFrame:
    """Mask the points in a simulated periodic outage and measure the forward-fill error on them."""
    is_masked = in_outage("time_us", cycle_ms, outage_ms)
    points = points.withColumn("cycle", floor_div(col("time_us"), cycle_ms * 1000))
    error = F.abs(col("value") - col("estimate"))
    estimates = _estimate_outage_values(points, is_masked, cycle_ms)
    return (
        join_lookup(points.filter(is_masked), estimates, ["id", "cycle"], "left")
        .groupBy("id")
        .agg(
            count("*").alias("masked_points"),
            count(error).alias("scored_points"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
        )
    )


def _estimate_outage_values(
    points: DataFrame, is_masked: Column, cycle_ms: int
) -> DataFrame:
    """Return the forward-filled value for each outage as ``(id, cycle, estimate)``.

    An outage occurs at the start of its cycle, so the estimate uses only earlier cycles.
    """
    cycles = (
        points.withColumn("time_us", when(~is_masked, col("time_us")))
        .groupBy("id", "cycle")
        .agg(*bucket_aggregates(PointOrder(points, cycle_ms)))
        .withColumn(
            "slice", quotient(col("cycle"), BLOCK_WINDOWS.get(points.sparkSession))
        )
    )
    latest_point = when(isnotnull("latest_us"), struct("latest_us", "latest_value"))
    scanned = scan_slices(
        cycles, ["id"], ["cycle"], {"carry": max_before(latest_point)}
    )
    return scanned.select("id", "cycle", col("carry.latest_value").alias("estimate"))
