"""Cluster time series by shape, independent of offset and scale."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    collect_list,
    concat,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    reduce,
    sort_array,
    sqrt,
    struct,
    transform,
)
from pyspark.sql.functions import col

from evenstep.functions.ordering import PointOrder
from evenstep.operators.buckets import aggregate_buckets
from evenstep.operators.grid import Grid
from evenstep.operators.resample import expand_runs, to_runs
from evenstep.sources.files import materialize

Batches = Iterator[pa.RecordBatch]

# Ignore smaller gains, or duplicate series could oscillate between equal centroids indefinitely.
_ROUNDING_TOLERANCE = 1e-12


def build_shape_profiles(points: DataFrame, grid: Grid) -> DataFrame:
    """Return ``(id, profile)`` rows with the z-normalized closing value of each window.

    Windows before a series starts are backfilled with its first value. Constant series are dropped.
    """
    first_value = max_by(
        "value", PointOrder(points, grid.size_ms).by_time(descending=True)
    )
    buckets = aggregate_buckets(
        points, grid.size_ms, first_value.cast("double").alias("opening")
    )
    closings = sort_array(collect_list(struct("window_ms", "latest_value")))[
        "latest_value"
    ]
    length, levels = grid.window_count, col("levels")
    padding = array_repeat(
        min_by("opening", "window_ms"), (length - count("*")).cast("int")
    )

    def mean(term: Callable[[Column], Column]) -> Column:
        return reduce(levels, lit(0.0), lambda acc, level: acc + term(level)) / length

    return (
        expand_runs(to_runs(buckets, grid), grid.size_ms)
        .groupBy("id")
        .agg(concat(padding, closings).alias("levels"))
        .filter(array_min(levels) < array_max(levels))
        .withColumn("mean", mean(lambda level: level))
        .withColumn("sd", sqrt(mean(lambda level: (level - col("mean")) ** 2)))
        .withColumn(
            "profile",
            transform(levels, lambda level: (level - col("mean")) / col("sd")),
        )
        .select("id", "profile")
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int, tolerance: float = 0.01
) -> DataFrame:
    """Run k-means and return each series' ``cluster_no`` and squared ``distance`` to its centroid.

    Centroids are initialized from the first profiles by id, so results are reproducible. Iteration
    stops once the fraction of series closer to another centroid than to their own is at most
    ``tolerance``. MLlib's k-means supports neither this initialization nor this stopping criterion.
    """
    profiles = materialize(profiles, "profiles")
    seeds = profiles.orderBy("id").limit(clusters).collect()
    assignment_centroids = means = np.array([seed.profile for seed in seeds])
    if seeds:
        means, _ = _update_centroids(
            profiles, assignment_centroids, assignment_centroids
        )
        while True:
            next_means, reassigned_ratio = _update_centroids(
                profiles, means, assignment_centroids
            )
            if reassigned_ratio <= tolerance:
                break
            assignment_centroids, means = means, next_means
    return profiles.mapInArrow(
        partial(_assign_clusters, assigned_by=assignment_centroids, means=means),
        "id string, cluster_no int, distance double",
    )


def _update_centroids(
    profiles: DataFrame, centres: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the updated centroids and the fraction of series reassigned in one k-means iteration.

    ``centres`` holds the current centroids and ``before`` those from the previous iteration.
    """
    partial_sums = profiles.select("profile").mapInArrow(
        partial(_sum_clusters, centres=centres, before=before),
        "cluster_no bigint, members bigint, moved bigint, sums array<double>",
    )
    totals = (
        partial_sums.select("*", posexplode("sums").alias("place", "total"))
        .groupBy("cluster_no", "place")
        .agg(
            (F.sum("total") / F.sum("members")).alias("mean"),
            F.sum("members").alias("members"),
            F.sum("moved").alias("moved"),
        )
        .toArrow()
    )
    columns = {name: totals[name].to_numpy() for name in totals.column_names}
    means = centres.copy()
    means[columns["cluster_no"], columns["place"]] = columns["mean"]
    return means, columns["moved"].sum() / columns["members"].sum()


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["profile"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _squared_distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((profiles - centres) ** 2).sum(axis=1)


def _nearest_centroids(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(
        [_squared_distances(profiles, centre) for centre in centres], axis=0
    )


def _sum_clusters(batches: Batches, centres: np.ndarray, before: np.ndarray) -> Batches:
    for batch in batches:
        profiles = _to_matrix(batch)
        labels = _nearest_centroids(profiles, centres)
        baseline_dist = _squared_distances(
            profiles, centres[_nearest_centroids(profiles, before)]
        )
        moved = (
            _squared_distances(profiles, centres[labels])
            < baseline_dist - _ROUNDING_TOLERANCE
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "cluster_no": label,
                    "members": (labels == label).sum(),
                    "moved": moved[labels == label].sum(),
                    "sums": profiles[labels == label].sum(axis=0),
                }
                for label in np.unique(labels)
            ]
        )


def _assign_clusters(
    batches: Batches, assigned_by: np.ndarray, means: np.ndarray
) -> Batches:
    for batch in batches:
        profiles = _to_matrix(batch)
        labels = _nearest_centroids(profiles, assigned_by)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "cluster_no": labels.astype(np.int32),
                "distance": _squared_distances(profiles, means[labels]),
            }
        )
