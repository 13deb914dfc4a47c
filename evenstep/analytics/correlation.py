"""Autocorrelation, cross-correlation and autoregression of resampled series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    max_by,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.functions import col

from evenstep.analytics.moving import resample_with_lookback
from evenstep.functions.rows import stack_rows
from evenstep.operators.grid import Grid
from evenstep.operators.joins import FIELD_BYTES
from evenstep.operators.resample import resample_points
from evenstep.settings import BROADCAST_BYTES


def compute_autocorrelation(
    points: DataFrame, grid: Grid, lags: Sequence[int]
) -> DataFrame:
    """Compute each series' autocorrelation at the given ``lags``, measured in windows."""
    lagged_cols = {
        f"partner_{lag}": F.lag("value", lag).over(grid.in_order()) for lag in lags
    }
    return _correlate_by_lag(
        resample_with_lookback(points, grid, max(lags), lagged_cols), lags
    )


def compute_cross_correlation(
    points: DataFrame, grid: Grid, reference_id: str, lags: Sequence[int]
) -> DataFrame:
    """Correlate every other series with the reference series, lagged by ``lags`` windows."""
    lag, value = col("lag"), col("value")
    lagged_ref = (
        resample_points(points.filter(col("id") == reference_id), grid)
        .withColumn("lag", explode(lit(list(lags)).cast("array<bigint>")))
        .groupBy((col("window_ms") + lag * grid.size_ms).alias("window_ms"))
        .agg(
            *(
                F.max(when(lag == offset, value)).alias(f"partner_{offset}")
                for offset in lags
            )
        )
    )
    max_bytes = (
        (grid.window_count + max(lags) - min(lags)) * (len(lags) + 2) * FIELD_BYTES
    )
    strategy = (
        "broadcast"
        if max_bytes <= BROADCAST_BYTES.get(points.sparkSession)
        else "merge"
    )
    targets = resample_points(points.filter(col("id") != reference_id), grid)
    return _correlate_by_lag(
        targets.join(lagged_ref.hint(strategy), "window_ms", "left"), lags
    )


def _correlate_by_lag(paired: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute Pearson's r of ``value`` and each ``partner_<lag>``; null if either is constant."""
    lagged_values = stack_rows(
        ["lag", "x"], ((lag, col(f"partner_{lag}")) for lag in lags)
    )
    x = col("x")
    y = when(isnotnull("x"), col("value"))
    # Detect constant series with min and max, since rounding can leave their variance nonzero.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        paired.select("id", "value", lagged_values)
        .groupBy("id", "lag")
        .agg(
            count(x).alias("pair_count"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


def fit_autoregression(points: DataFrame, grid: Grid) -> DataFrame:
    """Fit an AR(1) model to each series by least squares and predict its next value."""
    pairs = resample_with_lookback(
        points, grid, 1, {"earlier": F.lag("value").over(grid.in_order())}
    )
    x, y = col("earlier"), col("value")
    slope = when(F.min(x) < F.max(x), regr_slope(y, x)).otherwise(0.0)
    return (
        pairs.filter(x.isNotNull())
        .groupBy("id")
        .agg(
            count("*").alias("pair_count"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            (avg(y) + slope * (max_by(y, "window_ms") - avg(x))).alias("next_value"),
        )
    )
