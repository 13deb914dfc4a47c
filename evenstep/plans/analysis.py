"""Analytical queries over series resampled to one-second windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenstep.analytics import (
    across,
    correlation,
    despike,
    forecast,
    moving,
    seasonal,
    segments,
    shapes,
    similarity,
    sketches,
    spectrum,
)
from evenstep.operators.grid import Grid
from evenstep.plans.data import DataFolder
from evenstep.settings import CYCLE_MS, MINUTE_MS, SECOND_MS

OWN_LAGS_S = (1, 10, 60, 80, 120, 240)
LEADER_LAGS_S = (-30, -20, -10, 0, 10, 20, 30)

# Thresholds sit just above integers so rounding error cannot flip the result for an integer score.
SPIKE_DEVIATIONS = 3.000001
ANOMALY_SCORE = 4.000001


def _load_points_and_grid(
    spark: SparkSession, data_dir: str, size_ms: int = SECOND_MS
) -> tuple[DataFrame, Grid]:
    points = DataFolder(spark, data_dir).points()
    return points, Grid.covering(points, size_ms)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot series ``A`` and ``B`` into a wide table for multivariate analysis."""
    return across.pivot_series(
        *_load_points_and_grid(spark, data_dir), {"a": "A", "b": "B"}
    )


def cross_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean and range across all series for each second.

    Series are weighted equally, and one with no readings contributes its forward-filled value.
    """
    return across.aggregate_by_window(*_load_points_and_grid(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each second's change and its trailing one-minute mean and range."""
    return moving.compute_rolling_stats(
        *_load_points_and_grid(spark, data_dir), length=60
    )


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each series with a weight of 0.1 on the latest second."""
    return moving.smooth_exponentially(
        *_load_points_and_grid(spark, data_dir), alpha=0.1
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at ``OWN_LAGS_S`` to detect periodicity.

    The result is null where either side has zero variance.
    """
    correlations = correlation.compute_autocorrelation(
        *_load_points_and_grid(spark, data_dir), OWN_LAGS_S
    )
    return correlations.withColumnRenamed("lag", "lag_seconds")


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each series with ``A``, which leads at positive lags and trails at negative."""
    correlations = correlation.compute_cross_correlation(
        *_load_points_and_grid(spark, data_dir), "A", LEADER_LAGS_S
    )
    return correlations.withColumnRenamed("lag", "lag_seconds")


def dominant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' three dominant periods and their share of its spectral power."""
    return spectrum.find_dominant_frequencies(
        *_load_points_and_grid(spark, data_dir), count=3
    )


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each non-constant series' five nearest neighbours, to spot redundant or proxy sensors."""
    return similarity.find_nearest_series(
        *_load_points_and_grid(spark, data_dir), count=5
    )


def autoregression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each series and forecast the next second."""
    return correlation.fit_autoregression(*_load_points_and_grid(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the seconds that deviate from their series' seasonal baseline.

    The baseline is the mean of each ten-second slot in the cycle. A second is reported if its
    absolute residual exceeds ``ANOMALY_SCORE`` times the series' typical residual.
    """
    return seasonal.detect_seasonal_anomalies(
        *_load_points_and_grid(spark, data_dir), CYCLE_MS, 10 * SECOND_MS, ANOMALY_SCORE
    )


def level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at its level shifts and return each segment's length and mean.

    A change point must leave 30 seconds on each side and explain over 5% of the series' variance.
    """
    return segments.segment_series(*_load_points_and_grid(spark, data_dir))


def despike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' normal range, since a forward-filled spike would distort many windows.

    Uses sigma clipping: points beyond ``SPIKE_DEVIATIONS`` from the mean are removed iteratively
    until no outliers remain.
    """
    return despike.clip_spikes(DataFolder(spark, data_dir).points(), SPIKE_DEVIATIONS)


def forecast_last_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the held-out last minute, alongside the actual and forward-filled values.

    Only series with at least five minutes of non-constant history are included.
    """
    return forecast.backtest_forecasts(
        *_load_points_and_grid(spark, data_dir), horizon=60, least_history=300
    )


def series_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into up to six clusters by shape, regardless of level or scale.

    ``distance`` is the distance from a series' per-minute profile to its cluster centroid.
    """
    profiles = shapes.build_shape_profiles(
        *_load_points_and_grid(spark, data_dir, MINUTE_MS)
    )
    return shapes.cluster_profiles(profiles, clusters=6)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' time-weighted 5th, 50th and 95th percentiles."""
    return sketches.value_quantiles(
        *_load_points_and_grid(spark, data_dir), percents=(5, 50, 95)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per micro-batch, to help tune the watermark delay."""
    breakpoints = DataFolder(spark, data_dir).breakpoints()
    return sketches.delay_quantiles(breakpoints, percents=(50, 90, 99))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active and cumulative series counts per minute, to help size streaming state."""
    counts = sketches.count_series(DataFolder(spark, data_dir).points())
    return counts.withColumnRenamed("period_start", "minute_start")
