"""Detect level shifts by binary segmentation.

A segment's cost is the sum of its squared deviations from its mean. Splitting ``n`` windows after
the first ``k`` has a gain (cost reduction) of ``d**2 * n / (k * (n - k))``, where ``d`` is the sum
of the first ``k`` deviations. Prefix sums are therefore enough to score every split.

On a short grid, each series is segmented in one task. On a long grid, all series are split level by
level with joins; there are few levels because every split must gain a fixed fraction of the
initial cost.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_millis,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient
from evenstep.operators.grid import Grid
from evenstep.operators.resample import resample_points
from evenstep.operators.slices import scan_slices, sum_before
from evenstep.settings import SLICE_ROWS
from evenstep.sources.files import WorkTables

# Gains within this relative tolerance of the best count as ties; the earliest split is chosen.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SplitCriteria:
    """Thresholds for accepting a split.

    A split must leave at least ``least_windows`` windows on each side, and its gain must exceed
    ``least_share`` of the series' initial cost.
    """

    least_windows: int = 30
    least_share: float = 0.05


def segment_series(
    points: DataFrame, grid: Grid, criteria: SplitCriteria = SplitCriteria()
) -> DataFrame:
    """Segment each series and return ``(id, segment_start, window_count, mean_value)`` rows."""
    if grid.window_count <= SLICE_ROWS.get(points.sparkSession):
        segments = (
            resample_points(points, replace(grid, block_windows=grid.window_count or 1))
            .select("id", "window_ms", "value")
            .groupBy("id")
            .applyInArrow(
                lambda series: _segment_in_task(series, criteria),
                "id string, start_ms bigint, size bigint, mean_value double",
            )
        )
    else:
        segments = _segment_with_joins(resample_points(points, grid), grid, criteria)
    return segments.select(
        "id",
        timestamp_millis("start_ms").alias("segment_start"),
        col("size").alias("window_count"),
        "mean_value",
    )


def _segment_in_task(series: pa.Table, criteria: SplitCriteria) -> pa.Table:
    order = np.argsort(series["window_ms"].to_numpy())
    window_ms = series["window_ms"].to_numpy()[order]
    values = series["value"].to_numpy()[order]
    min_gain = (
        criteria.least_share * len(values) * values.var() if np.ptp(values) else np.inf
    )
    pending, segments = [(0, len(values))], []
    while pending:
        start, end = pending.pop()
        size, mean = end - start, values[start:end].mean()
        left = np.arange(criteria.least_windows, size - criteria.least_windows + 1)
        cusum = np.cumsum(values[start:end] - mean)
        gains = (
            (cusum[left - 1] - cusum[-1] * left / size) ** 2
            * size
            / (left * (size - left))
        )
        if left.size and gains.max() > min_gain:
            split = start + int(
                left[np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))]
            )
            pending += [(start, split), (split, end)]
        else:
            segments.append(
                {"start_ms": window_ms[start], "size": size, "mean_value": mean}
            )
    return pa.Table.from_pylist(segments).add_column(
        0, "id", series["id"][: len(segments)]
    )


def _segment_with_joins(
    windows: DataFrame, grid: Grid, criteria: SplitCriteria
) -> DataFrame:
    """Split all open segments in parallel, one level per iteration.

    Each segment stores the prefix sum of deviations from the series mean (``centre``) at both ends.
    """
    root_segments = windows.groupBy("id").agg(
        avg("value").alias("centre"),
        (criteria.least_share * count("*") * var_pop("value")).alias("least_saving"),
        F.min("window_ms").alias("start_ms"),
        count("*").alias("size"),
        lit(0.0).alias("sum_at_start"),
        lit(0.0).alias("sum_at_end"),
        (F.min("value") < F.max("value")).alias("open"),
    )
    can_split = col("open") & (col("size") >= 2 * criteria.least_windows)
    with WorkTables(windows.sparkSession, "segments") as work:
        segments = work.store(root_segments)
        prefix_sums = work.store(_compute_prefix_sums(windows, segments, grid))
        while not segments.filter(can_split).isEmpty():
            children = _apply_splits(
                _find_best_splits(
                    prefix_sums, segments.filter(can_split), grid, criteria
                ),
                grid,
            )
            previous, segments = segments, work.store(
                segments.filter(~can_split).unionByName(children)
            )
            work.release(previous)
        return work.keep(segments).withColumn(
            "mean_value", col("centre") + _mean_deviation()
        )


def _mean_deviation() -> Column:
    return (col("sum_at_end") - col("sum_at_start")) / col("size")


def _explode_by_block(segments: DataFrame, grid: Grid) -> DataFrame:
    """Replicate each segment to every block it overlaps, so that ``block`` can be a join key."""
    last_ms = col("start_ms") + (col("size") - 1) * grid.size_ms
    blocks = sequence(grid.block_of(col("start_ms")), grid.block_of(last_ms))
    return segments.withColumn("block", explode(blocks)).hint("shuffle_hash")


def _compute_prefix_sums(
    windows: DataFrame, root_segments: DataFrame, grid: Grid
) -> DataFrame:
    """Compute each window's exclusive prefix sum of deviations from the series mean."""
    joined = windows.join(_explode_by_block(root_segments, grid), ["id", "block"])
    scans = {"before": sum_before(col("value") - col("centre"))}
    summed = scan_slices(
        joined.withColumnRenamed("block", "slice"), ["id"], ["window_ms"], scans
    )
    return summed.select(
        "id",
        col("slice").alias("block"),
        "window_ms",
        zeroifnull("before").alias("sum_at_cut"),
    )


def _find_best_splits(
    prefix_sums: DataFrame, segments: DataFrame, grid: Grid, criteria: SplitCriteria
) -> DataFrame:
    """Find the split with the highest gain in each segment.

    ``kept`` is the number of windows before the split, and ``worthwhile`` is true if the gain
    exceeds the required minimum.
    """
    size, left_size = col("size"), col("kept")
    cusum = col("sum_at_cut") - col("sum_at_start") - _mean_deviation() * left_size
    splits = (
        prefix_sums.join(_explode_by_block(segments, grid), ["id", "block"])
        .withColumn("kept", quotient(col("window_ms") - col("start_ms"), grid.size_ms))
        .filter(
            left_size.between(criteria.least_windows, size - criteria.least_windows)
        )
        .withColumn("saving", cusum**2 * size / left_size / (size - left_size))
    )
    # Filter within each block first, so only its best splits are compared across blocks.
    for partition_keys in (["id", "block", "start_ms"], ["id", "start_ms"]):
        threshold = F.max("saving").over(Window.partitionBy(partition_keys)) * (
            1 - _TIE_TOLERANCE
        )
        splits = splits.withColumn("bar", threshold).filter(col("saving") >= col("bar"))
    return splits.groupBy(segments.columns).agg(
        F.min(left_size).alias("kept"),
        min_by("sum_at_cut", left_size).alias("sum_at_cut"),
        (F.max("saving") > col("least_saving")).alias("worthwhile"),
    )


def _apply_splits(splits: DataFrame, grid: Grid) -> DataFrame:
    """Replace each segment with its two children, or close it if the split's gain is too low."""
    names = ("start_ms", "size", "sum_at_start", "sum_at_end")
    start_ms, size, sum_at_start, sum_at_end = map(col, names)
    left_size = col("kept")
    sum_at_split = col("sum_at_cut")
    should_split = col("worthwhile")

    def make_segment(*fields: Column) -> Column:
        return struct(*(field.alias(name) for field, name in zip(fields, names)))

    children = array(
        make_segment(start_ms, left_size, sum_at_start, sum_at_split),
        make_segment(
            start_ms + left_size * grid.size_ms,
            size - left_size,
            sum_at_split,
            sum_at_end,
        ),
    )
    segments = when(should_split, children).otherwise(array(struct(*names)))
    return splits.select(
        "id", "centre", "least_saving", should_split.alias("open"), inline(segments)
    )
