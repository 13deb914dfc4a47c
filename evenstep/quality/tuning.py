"""Evaluate candidate watermark delays and window sizes against recorded data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import floor_to, quotient, window_start_millis
from evenstep.functions.values import mean_with_carry, sum_or_zero
from evenstep.operators.buckets import aggregate_buckets
from evenstep.operators.grid import Grid
from evenstep.operators.joins import join_stored
from evenstep.operators.lateness import flag_late_arrivals
from evenstep.operators.resample import to_runs
from evenstep.settings import WINDOW_MS
from evenstep.sources.files import materialize


def evaluate_watermark_delays(
    breakpoints: DataFrame, delays_s: Sequence[int], size_ms: int = WINDOW_MS
) -> DataFrame:
    """Count the late points and the affected series and windows for each watermark delay."""
    is_late = col("late")
    lateness_us = col("watermark_us") - col("time_us")
    # Points that are on time for every delay only count toward the total, so they share one group.
    per_window = (
        flag_late_arrivals(breakpoints, delay_ms=0)
        .groupBy(
            when(is_late, col("id")).alias("id"),
            when(is_late, window_start_millis("time_us", size_ms)),
        )
        .agg(
            count("*").alias("total"),
            *(
                count_if(lateness_us >= s * 1_000_000).alias(f"points_{s}")
                for s in delays_s
            ),
        )
    )
    per_series = per_window.groupBy("id").agg(
        F.sum("total").alias("total"),
        *(F.sum(f"points_{s}").alias(f"points_{s}") for s in delays_s),
        *(count_if(col(f"points_{s}") > 0).alias(f"windows_{s}") for s in delays_s),
    )

    def build_metrics(delay_s: int) -> Column:
        late_count = col(f"points_{delay_s}")
        return struct(
            lit(delay_s).alias("delay_seconds"),
            sum_or_zero(late_count).alias("late_points"),
            count_if(late_count > 0).alias("affected_series"),
            sum_or_zero(f"windows_{delay_s}").alias("affected_windows"),
            (F.sum(late_count) / F.sum("total")).alias("late_share"),
        )

    metrics = per_series.agg(array(*map(build_metrics, delays_s)).alias("verdicts"))
    return metrics.select(inline("verdicts"))


def evaluate_window_sizes(points: DataFrame, sizes_ms: Sequence[int]) -> DataFrame:
    """Compute window counts and the absolute error between points and window values for each size.

    No window rows are generated. Points are aggregated into buckets whose size divides every
    candidate size. If no window value falls strictly between a bucket's minimum and maximum, its
    errors are derived from its sum. Only points in the other buckets are joined to window values.
    """
    base_grid = Grid.covering(points, math.gcd(*sizes_ms))
    readings = points.select(
        "id",
        window_start_millis("time_us", base_grid.size_ms).alias("bucket_ms"),
        "value",
    )
    buckets = materialize(_values_at_sizes(points, base_grid, sizes_ms), "buckets")
    values = {size: col(f"value_{size}") for size in sizes_ms}
    min_value = col("least")
    max_value = col("greatest")
    join_keys = ["bucket_ms", "id"]
    straddles = reduce(
        or_, ((min_value < value) & (value < max_value) for value in values.values())
    )
    bucket_errors = buckets.withColumns(
        {
            f"error_{size}": when(
                ~straddles, F.abs(col("total") - col("point_count") * value)
            )
            for size, value in values.items()
        }
    )
    straddling_buckets = buckets.filter(straddles).select(*join_keys, *values.values())
    point_errors = join_stored(readings, straddling_buckets, join_keys).select(
        *(
            F.abs(col("value") - value).alias(f"error_{size}")
            for size, value in values.items()
        )
    )

    def build_metrics(size: int) -> Column:
        start = floor_to(col("bucket_ms"), size)
        value = values[size]
        remaining_windows = quotient(base_grid.coarsened(size).end_ms - start, size)
        window_count = F.sum(when(isnull("carry_us"), remaining_windows))
        observed_count = count_if(
            ~window_start_millis("carry_us", size).eqNullSafe(start)
        )
        return struct(
            lit(size).cast("bigint").alias("window_size"),
            window_count.alias("window_count"),
            (window_count - observed_count).alias("filled_windows"),
            (F.sum(f"error_{size}") / F.sum("point_count")).alias("mean_error"),
            F.max(greatest(max_value - value, value - min_value)).alias("max_error"),
        )

    errors = bucket_errors.unionByName(point_errors, allowMissingColumns=True)
    metrics = errors.agg(array(*map(build_metrics, sizes_ms)).alias("verdicts"))
    return metrics.select(inline("verdicts")).filter(isnotnull("window_count"))


def _values_at_sizes(
    points: DataFrame, base_grid: Grid, sizes_ms: Sequence[int]
) -> DataFrame:
    """Return each base-grid bucket with its min, max, carry time and windows' ``value_<size>``."""
    # Align blocks to every size so that no window is split across two blocks.
    lcm_ms = math.lcm(*sizes_ms)
    block_ms = max(lcm_ms, base_grid.block_ms - base_grid.block_ms % lcm_ms)
    grid = replace(
        base_grid,
        start_ms=base_grid.start_ms - base_grid.start_ms % lcm_ms,
        block_windows=block_ms // base_grid.size_ms,
    )
    min_max_aggs = F.min("value").alias("least"), F.max("value").alias("greatest")
    buckets = (
        to_runs(aggregate_buckets(points, grid.size_ms, *min_max_aggs), grid)
        .filter(col("run_start") == col("bucket_ms"))
        .withColumns(
            {f"start_{size}": floor_to(col("bucket_ms"), size) for size in sizes_ms}
        )
    )
    # In ascending size order, each partitioning is a prefix of the previous one, so a single sort
    # is enough for all sizes.
    for size in sorted(sizes_ms):
        start_cols = (
            f"start_{other}"
            for other in sorted(sizes_ms, reverse=True)
            if other % size == 0
        )
        window_spec = Window.partitionBy(*grid.group_keys, *start_cols)
        aggregates = (
            F.sum("total"),
            F.sum("point_count"),
            min_by("carry_value", "bucket_ms"),
        )
        value = mean_with_carry(
            *(aggregate.over(window_spec) for aggregate in aggregates)
        )
        if size == grid.size_ms:
            value = mean_with_carry(
                col("total"), col("point_count"), col("carry_value")
            )
        buckets = buckets.withColumn(f"value_{size}", value)
    summary_cols = (
        "id",
        "bucket_ms",
        "point_count",
        "total",
        "least",
        "greatest",
        "carry_us",
    )
    return buckets.select(*summary_cols, *(f"value_{size}" for size in sizes_ms))
