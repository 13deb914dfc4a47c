"""Resample breakpoint series to a regular interval.

A window's value is the unweighted mean of its points and its *carry*, the series' latest earlier
point. It is computed in three steps, without a join and without collecting a window's points:

1. The points of each non-empty window are aggregated into a *bucket*.
2. A *run* is a bucket together with the empty windows after it. Its carry and its end come from
   the adjacent buckets.
3. Runs are expanded to windows last, so the forward-filled rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    timestamp_millis,
    when,
)
from pyspark.sql.functions import col

from evenstep.functions.values import mean_with_carry
from evenstep.operators.buckets import (
    aggregate_grid_buckets,
    roll_up_buckets,
    aggregate_buckets,
)
from evenstep.operators.grid import Grid
from evenstep.operators.points import to_points
from evenstep.session import parallelism, get_partition_count
from evenstep.settings import WINDOW_MS


def resample(
    breakpoints: DataFrame,
    size_ms: int = WINDOW_MS,
    *,
    between_ms: tuple[int, int] | None = None,
    leading_nulls: bool = False,
) -> DataFrame:
    """Resample a table ``(id, data, event_time)`` to ``(id, value, window_start, window_size)``.

    Each series gets every window from its own first point through the table's last point.

    :param between_ms: emit the windows that start in this inclusive range instead.
        Earlier points, however old, are still carried forward.
    :param leading_nulls: also emit the windows before a series' first point, with a null value.
    """
    if between_ms is None:
        points = to_points(breakpoints)
        grid = Grid.covering(points, size_ms)
    else:
        grid = Grid.empty(breakpoints.sparkSession, size_ms).between(*between_ms)
        # Filter on the stored column so the predicate is pushed down to the file scan.
        end = timestamp_millis(lit(grid.end_ms))
        points = to_points(breakpoints.filter(col("event_time") < end))
    runs = to_runs(
        aggregate_grid_buckets(points, grid), grid, from_grid_start=leading_nulls
    )
    return as_window_table(window_values(runs, size_ms), size_ms)


def resample_at_sizes(breakpoints: DataFrame, sizes_ms: Sequence[int]) -> DataFrame:
    """Resample to several window sizes, shuffling the points only once."""
    points = to_points(breakpoints)
    fine_grid = Grid.covering(points, math.gcd(*sizes_ms))
    fine_buckets = aggregate_buckets(points, fine_grid.size_ms)

    def resample_at_size(size_ms: int) -> DataFrame:
        buckets = (
            fine_buckets
            if size_ms == fine_grid.size_ms
            else roll_up_buckets(fine_buckets, size_ms)
        )
        runs = to_runs(buckets, fine_grid.coarsened(size_ms))
        return as_window_table(window_values(runs, size_ms), size_ms)

    return reduce(DataFrame.unionByName, map(resample_at_size, sizes_ms))


def resample_points(points: DataFrame, grid: Grid) -> DataFrame:
    """Resample to ``(id, block, window_ms, value, observed)``, partitioned by ``grid.group_keys``."""
    return window_values(
        to_runs(aggregate_grid_buckets(points, grid), grid), grid.size_ms, "block"
    )


def to_runs(buckets: DataFrame, grid: Grid, from_grid_start: bool = False) -> DataFrame:
    """Add each bucket's ``block``, its carry and its window range ``[run_start, run_end)``.

    Buckets need ``id`` and ``bucket_ms``. Each column ``latest_<x>`` is carried to the next bucket
    as ``carry_<x>``. A bucket that precedes its block covers only empty windows, if any.

    :param from_grid_start: extend each series' first run back to the start of the grid.
    """
    bucket_ms, block = col("bucket_ms"), col("block")
    block_buckets = buckets.withColumn("block", grid.block_of(bucket_ms))
    if grid.block_count > 1:
        carried_buckets = _carry_across_blocks(block_buckets, grid, from_grid_start)
        block_buckets = block_buckets.unionByName(
            carried_buckets, allowMissingColumns=True
        )
    window_spec = grid.in_order("bucket_ms")
    block_start = grid.block_start(block)
    carry_cols = {
        name.replace("latest_", "carry_"): lag(name).over(window_spec)
        for name in buckets.columns
        if name.startswith("latest_")
    }
    run_start = greatest(bucket_ms, block_start)
    if from_grid_start:
        is_first = lag(bucket_ms).over(window_spec).isNull()
        run_start = when(is_first, block_start).otherwise(run_start)
    run_end = coalesce(lead(bucket_ms).over(window_spec), grid.block_start(block + 1))
    # Set the partition count explicitly: AQE would size partitions by buckets, not output windows.
    spark = buckets.sparkSession
    num_partitions = max(parallelism(spark), get_partition_count(spark, grid.row_count))
    repartitioned = block_buckets.repartition(num_partitions, *grid.group_keys)
    return repartitioned.withColumns(
        {**carry_cols, "run_start": run_start, "run_end": run_end}
    )


def _carry_across_blocks(
    buckets: DataFrame, grid: Grid, from_grid_start: bool
) -> DataFrame:
    """Copy each block's last bucket into the following blocks, through the next non-empty one.

    With ``from_grid_start``, each block before a series' first gets a null placeholder bucket.
    """
    payload_cols = [name for name in buckets.columns if name not in ("id", "block")]
    block = col("block")
    last_bucket_aggs = (max_by(name, "bucket_ms").alias(name) for name in payload_cols)
    series_window = Window.partitionBy("id").orderBy(block)
    last_buckets = (
        buckets.groupBy(block, "id")
        .agg(*last_bucket_aggs)
        .withColumn("reach", lead(block, 1, grid.block_count - 1).over(series_window))
    )
    carried_buckets = last_buckets.filter(block < col("reach")).select(
        "id", *payload_cols, explode(sequence(block + 1, "reach")).alias("block")
    )
    if not from_grid_start:
        return carried_buckets
    placeholders = (
        last_buckets.groupBy("id")
        .agg(F.min(block).alias("block"))
        .filter(block > 0)
        .select("id", explode(sequence(lit(0), block - 1)).alias("block"))
        .withColumn("bucket_ms", grid.block_start(block))
    )
    return carried_buckets.unionByName(placeholders, allowMissingColumns=True)


def expand_runs(runs: DataFrame, size_ms: Column | int) -> DataFrame:
    """Explode each run into one row per window, adding ``window_ms`` and an ``observed`` flag."""
    start, end = col("run_start"), col("run_end")
    window_starts = when(start < end, sequence(start, end - 1, lit(size_ms)))
    windows = runs.withColumn("window_ms", explode(window_starts))
    return windows.withColumn("observed", col("window_ms") == col("bucket_ms"))


def observed_or_filled(observed: Column, filled: Column) -> Column:
    """Return ``observed`` for the bucket's own window, ``filled`` after it and null before it."""
    return when(col("observed"), observed).when(
        col("window_ms") > col("bucket_ms"), filled
    )


def window_values(
    runs: DataFrame, size_ms: Column | int, *extra_cols: str
) -> DataFrame:
    """Expand batch or streaming runs to ``(id, window_ms, value, observed, *extra_cols)``."""
    mean = mean_with_carry(col("total"), col("point_count"), col("carry_value"))
    value = observed_or_filled(mean, col("latest_value")).alias("value")
    return expand_runs(runs, size_ms).select(
        "id", "window_ms", value, "observed", *extra_cols
    )


def as_window_table(
    windows: DataFrame, size_ms: int, *extra_cols: Column | str
) -> DataFrame:
    """Project windows to the window table schema, followed by ``extra_cols``."""
    return windows.select(
        "id",
        "value",
        timestamp_millis("window_ms").alias("window_start"),
        lit(size_ms).cast("bigint").alias("window_size"),
        *extra_cols,
    )
