"""Detect windows that deviate from a series' seasonal baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_millis,
    var_pop,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient
from evenstep.operators.grid import Grid
from evenstep.operators.resample import resample_points

# Below this RMS, residuals are floating-point noise and anomaly scores would be meaningless.
_MIN_SPREAD = 1e-6


def detect_seasonal_anomalies(
    points: DataFrame, grid: Grid, period_ms: int, slot_ms: int, threshold: float
) -> DataFrame:
    """Return windows more than ``threshold`` times the residual RMS away from their slot's mean."""
    slot = quotient(pmod("window_ms", period_ms), slot_ms)
    windows = resample_points(points, grid).withColumn("slot", slot)
    # Replicate each series' baseline to every block to avoid reshuffling the windows.
    blocks = sequence(lit(0).cast("bigint"), lit(grid.block_count - 1))
    baselines = _compute_seasonal_baselines(windows).withColumn(
        "block", explode(blocks)
    )
    expected = element_at("course", col("slot"))
    return (
        windows.join(baselines.hint("shuffle_hash"), grid.group_keys)
        .select(
            "id",
            timestamp_millis("window_ms").alias("window_start"),
            "value",
            expected.alias("expected"),
            ((col("value") - expected) / col("spread")).alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def _compute_seasonal_baselines(windows: DataFrame) -> DataFrame:
    """Compute each series' per-slot means and the RMS of its residuals from those means."""
    slot_stats = windows.groupBy("id", "slot").agg(
        avg("value").alias("expected"),
        count("*").alias("size"),
        var_pop("value").alias("variance"),
    )
    baselines = slot_stats.groupBy("id").agg(
        map_from_entries(collect_list(struct("slot", "expected"))).alias("course"),
        sqrt(F.sum(col("size") * col("variance")) / F.sum("size")).alias("spread"),
    )
    return baselines.filter(col("spread") >= _MIN_SPREAD)
