"""As-of join that finds a series' latest point at given timestamps without a range join.

Time is divided into fixed-size cells. In a cell with no probes only the last point can match, so
most points are eliminated by map-side aggregation. The rest are unioned with the probes into one
timeline, and a running maximum over it resolves every probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, max_by, when
from pyspark.sql.functions import col

from evenstep.functions.epoch import ceil_to, floor_to, to_millis, window_start_millis
from evenstep.functions.ordering import PointOrder
from evenstep.operators.joins import join_lookup
from evenstep.operators.points import point_struct
from evenstep.operators.slices import max_before, scan_slices
from evenstep.settings import SECOND_MS

_CELL_MS = 30 * SECOND_MS


def join_as_of(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``point``, the latest point of series ``id`` at or before ``at_ms`` (epoch milliseconds).

    The column is a struct of ``time_us`` and ``value``, or null if no point matches.
    """
    probe_keys = (
        probes.select("id", "at_ms")
        .dropna()
        .withColumn("slice", floor_to(col("at_ms"), _CELL_MS))
    )
    visible_from_ms = to_millis(ceil_to(col("time_us"), 1000))
    candidates = _select_as_of_candidates(points, probe_keys, visible_from_ms).select(
        "id", "slice", visible_from_ms.alias("at_ms"), point_struct().alias("fact")
    )
    timeline = candidates.unionByName(probe_keys.distinct(), allowMissingColumns=True)
    scanned = scan_slices(
        timeline.withColumn("asks", col("fact").isNull()),
        keys=["id"],
        order=["at_ms", "asks"],
        columns={"point": max_before(col("fact"))},
    )
    matches = scanned.filter(col("asks") & col("point").isNotNull()).select(
        "id", "at_ms", "point.*"
    )
    point = when(col("time_us").isNotNull(), point_struct()).alias("point")
    return join_lookup(probes, matches, ["id", "at_ms"], "left").select(
        *probes.columns, point
    )


def _select_as_of_candidates(
    points: DataFrame, probe_keys: DataFrame, visible_ms: Column
) -> DataFrame:
    """Keep the last point of each cell, and of each millisecond within a cell's probe range."""
    probe_bounds = probe_keys.groupBy("id", "slice").agg(
        F.min("at_ms").alias("first_ms"), F.max("at_ms").alias("last_ms")
    )
    sliced_points = points.withColumn("slice", window_start_millis("time_us", _CELL_MS))
    clamped_ms = least(greatest(visible_ms, "first_ms"), col("last_ms") + 1)
    return (
        join_lookup(sliced_points, probe_bounds, ["id", "slice"], "left")
        .groupBy("id", "slice", when(col("first_ms").isNotNull(), clamped_ms))
        .agg(
            F.max("time_us").alias("time_us"),
            max_by("value", PointOrder(points, _CELL_MS).by_time())
            .cast("double")
            .alias("value"),
        )
    )
