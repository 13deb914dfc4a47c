"""Find each series' normal range by iterating sigma clipping to convergence.

The retained values of a series always form a single interval, so clipping can run on a bounded
number of histogram bins (``cells``) per series, each with its count, mean, variance, min and max.
Small series get one bin per distinct value and large ones get equal-width bins. If a clipping
bound falls inside a bin, the series gets another pass with finer bins over the remaining range.
The result is exact either way.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    lit,
    struct,
    var_pop,
    width_bucket,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.operators.joins import join_lookup
from evenstep.operators.points import cast_values_to_double
from evenstep.settings import SLICE_ROWS
from evenstep.sources.files import materialize

_CLIP_STATE_SCHEMA = (
    "id string, rounds bigint, point_count bigint, kept_points bigint, "
    "mean_value double, min_value double, max_value double, finished boolean"
)


def clip_spikes(points: DataFrame, n_sigma: float) -> DataFrame:
    """Sigma-clip each series at ``n_sigma`` standard deviations and summarize the retained points.

    ``rounds`` counts the iterations that removed at least one point.
    """
    if not n_sigma > 1:
        raise ValueError(
            f"clipping at {n_sigma} deviations could remove a whole series"
        )
    points, num_bins = cast_values_to_double(points), SLICE_ROWS.get(
        points.sparkSession
    )
    stats = points.groupBy("id").agg(
        lit(0).cast("bigint").alias("rounds"),
        F.count("*").alias("point_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    remaining = join_lookup(
        points, stats.filter(col("point_count") > num_bins), ["id"], "left"
    )
    results = []
    while True:
        clipped = _build_histograms(remaining, num_bins).mapInArrow(
            lambda batches: (_clip_batch(batch, n_sigma) for batch in batches),
            _CLIP_STATE_SCHEMA,
        )
        clip_state = materialize(clipped, "despike")
        results.append(clip_state.filter("finished"))
        unconverged = clip_state.filter(~col("finished"))
        if unconverged.isEmpty():
            break
        in_range = col("value").between(col("min_value"), col("max_value"))
        remaining = join_lookup(points, unconverged, ["id"]).filter(in_range)
    return reduce(DataFrame.unionByName, results).select(
        "id",
        col("rounds").cast("int"),
        (col("point_count") - col("kept_points")).alias("removed_points"),
        "kept_points",
        "mean_value",
        "min_value",
        "max_value",
    )


def _build_histograms(points: DataFrame, num_bins: int) -> DataFrame:
    """Bin each series into ``cells``: equal-width if it has a value range, else one per value."""
    bin_index = width_bucket("value", "min_value", "max_value", num_bins).cast("double")
    bin_stats = struct(
        F.count("*").alias("size"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return (
        points.groupBy("id", "rounds", "point_count", coalesce(bin_index, "value"))
        .agg(bin_stats.alias("cell"))
        .groupBy("id")
        .agg(
            zeroifnull(F.max("rounds")).alias("rounds"),
            coalesce(F.max("point_count"), F.sum("cell.size")).alias("point_count"),
            collect_list("cell").alias("cells"),
        )
    )


def _clip_batch(batch: pa.RecordBatch, n_sigma: float) -> pa.RecordBatch:
    """Sigma-clip a batch of series, each until it converges or a bound falls inside a bin."""
    size, mean, variance, low, high = map(
        np.asarray, batch["cells"].flatten().flatten()
    )
    series_idx = batch["cells"].value_parent_indices().to_numpy()
    offsets = np.flatnonzero(np.diff(series_idx, prepend=-1))
    rounds = np.array(batch["rounds"])
    is_active = np.full(len(batch), True)
    is_kept = np.full(len(size), True)
    while is_active.any():
        weight = size * is_kept
        count = np.add.reduceat(weight, offsets)
        minimum = np.minimum.reduceat(np.where(is_kept, low, np.inf), offsets)
        maximum = np.maximum.reduceat(np.where(is_kept, high, -np.inf), offsets)
        centre = np.clip(
            np.add.reduceat(weight * mean, offsets) / count, minimum, maximum
        )
        sum_sq = np.add.reduceat(
            weight * (variance + (mean - centre[series_idx]) ** 2), offsets
        )
        radius = n_sigma * np.sqrt(sum_sq / count)
        lower = np.maximum(minimum, centre - radius)
        upper = np.minimum(maximum, centre + radius)
        converged = (lower == minimum) & (upper == maximum)

        in_bounds = (lower[series_idx] <= low) & (high <= upper[series_idx])
        straddles_bound = (
            ~in_bounds & (lower[series_idx] <= high) & (low <= upper[series_idx])
        )
        rounds += is_active & ~converged
        is_active &= ~converged & ~np.logical_or.reduceat(straddles_bound, offsets)
        is_kept &= in_bounds | ~is_active[series_idx]
    return pa.record_batch(
        {
            "id": batch["id"],
            "rounds": rounds,
            "point_count": batch["point_count"],
            "kept_points": count,
            "mean_value": centre,
            "min_value": lower,
            "max_value": upper,
            "finished": converged,
        }
    )
