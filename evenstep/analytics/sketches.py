"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    timestamp_millis,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import floor_div, quotient
from evenstep.functions.rows import stack_rows
from evenstep.operators.grid import Grid
from evenstep.operators.points import to_points
from evenstep.operators.resample import resample_points
from evenstep.settings import MINUTE_MS

# 2**14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
_PERIODS_PER_SLICE = 1_024


def value_quantiles(
    points: DataFrame, grid: Grid, percents: Sequence[int], rank_error: float = 0.01
) -> DataFrame:
    """Return approximate percentiles of each series' resampled values."""
    quantiles = _approx_quantiles(
        resample_points(points, grid), "id", col("value"), percents, rank_error
    )
    return quantiles.toDF("id", "pct", "window_count", "estimate")


def delay_quantiles(
    ingested_df: DataFrame, percents: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Return approximate percentiles of the delay from event time to ingest time, per batch."""
    points = to_points(ingested_df, "batch_no", "ingest_time")
    delay_us = unix_micros("ingest_time") - col("time_us")
    quantiles = _approx_quantiles(points, "batch_no", delay_us, percents, rank_error)
    return quantiles.toDF("batch_no", "pct", "point_count", "delay_us")


def _approx_quantiles(
    df: DataFrame,
    group_key: str,
    measure: Column,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    fractions = [percent / 100 for percent in percents]
    aggregated = df.groupBy(group_key).agg(
        count("*").alias("size"),
        percentile_approx(measure, fractions, round(2 / rank_error)).alias("estimates"),
    )
    quantile_rows = (
        (percent, col("size"), col("estimates")[i])
        for i, percent in enumerate(percents)
    )
    return aggregated.select(
        group_key, stack_rows(["pct", "row_count", "estimate"], quantile_rows)
    )


def count_series(points: DataFrame, period_ms: int = MINUTE_MS) -> DataFrame:
    """Count points and estimate the active and cumulative distinct series for each period.

    The cumulative HyperLogLog union is computed within slices of periods, then across slices using
    one sketch per slice.
    """
    periods = (
        points.groupBy(floor_div(col("time_us"), period_ms * 1000).alias("period"))
        .agg(
            count("*").alias("point_count"),
            hll_sketch_agg(xxhash64("id"), _HLL_BITS).alias("active"),
        )
        .withColumn("slice", quotient(col("period"), _PERIODS_PER_SLICE))
    )
    sketch_union = hll_union_agg("active")
    point_count = F.sum("point_count")
    prior_slices = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    prior_sketches = (
        periods.groupBy("slice")
        .agg(sketch_union.alias("active"), point_count.alias("point_count"))
        .select(
            "slice",
            when(
                point_count.over(prior_slices) > 0, sketch_union.over(prior_slices)
            ).alias("earlier"),
        )
    )
    running_window = Window.partitionBy("slice").orderBy("period")
    cumulative_sketch = hll_union("seen", coalesce("earlier", "seen"))
    return (
        periods.withColumn("seen", sketch_union.over(running_window))
        .join(prior_sketches.hint("shuffle_hash"), "slice")
        .select(
            timestamp_millis(col("period") * period_ms).alias("period_start"),
            "point_count",
            hll_sketch_estimate("active").alias("active_series"),
            hll_sketch_estimate(cumulative_sketch).alias("seen_series"),
        )
    )
