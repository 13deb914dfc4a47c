"""Backtest forecasts on the held-out end of each series against a last-value baseline.

One of four models is selected per series: naive (last level), historical median, linear trend or
seasonal. All are fitted with aggregates over the full history, which is then split into folds of
one horizon each; the model with the lowest total error across folds is selected.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    nvl,
    percentile_approx,
    pmod,
    regr_slope,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from evenstep.functions.epoch import quotient
from evenstep.operators.grid import Grid
from evenstep.operators.joins import join_stored
from evenstep.operators.resample import resample_points
from evenstep.session import scoped_partition_sizing
from evenstep.sources.files import WorkTables

# A model must beat the naive forecast by this factor, to avoid selecting it by chance.
_MARGIN = 0.9

# Floating-point tolerance within which mismatch scores are treated as equal.
_TIE = 1e-12


def backtest_forecasts(
    points: DataFrame,
    grid: Grid,
    horizon: int,
    least_history: int,
    longest_cycle: int = 90_000,
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``forecast`` for each series' last ``horizon`` windows.

    Series whose history is constant or shorter than ``least_history`` windows are excluded.

    :param longest_cycle: the maximum period, in windows, to search for within a block; the default
        is just over a day of one-second windows. Longer periods are searched for on the full
        history, downsampled by averaging. A task processes three times this many windows of a
        series at once, regardless of the series' length.
    """
    spark = points.sparkSession
    window_count = _estimate_window_count(points, grid)
    grid = replace(grid, block_windows=3 * longest_cycle, row_count=window_count)
    split_ms = grid.end_ms - horizon * grid.size_ms
    step = quotient(col("window_ms") - split_ms, grid.size_ms)
    indexed = resample_points(points, grid).select(
        "id", "block", step.alias("step"), "value"
    )
    with scoped_partition_sizing(spark, window_count), WorkTables(
        spark, "forecast"
    ) as work:
        windows = work.keep(work.store(_with_flat_run_length(indexed, grid)))
        history = windows.filter(col("step") < 0)
        series = work.store(_profiles(history, least_history))
        trend_and_period = _fit_trend_and_period(
            _mask_spikes(history, series), longest_cycle
        )
        series = work.store(series.join(trend_and_period, "id", "left"))
        if grid.block_count > 1:
            despiked = _mask_spikes(history, series)
            candidates = work.store(
                _find_candidate_lag_ranges(despiked, grid, longest_cycle)
            )
            periods = _select_best_lags(despiked, candidates, grid)
            with_lags = series.join(periods, "id", "left")
            series = work.store(
                with_lags.withColumn("period", nvl("lag", "period")).drop("lag")
            )
        with_phase = _mask_spikes(history, series).withColumn("phase", _phase())
        seasonal = work.keep(work.store(_compute_seasonal_profiles(with_phase)))
        best_models = _select_best_models(
            join_stored(with_phase, seasonal, ["id", "phase"], "left"), grid, horizon
        )
        series = work.keep(work.store(series.join(best_models, "id", "left")))

    holdout = join_stored(windows.filter(col("step") >= 0), series, ["id"])
    features = join_stored(
        holdout.withColumn("phase", _phase()), seasonal, ["id", "phase"], "left"
    )
    models = _candidate_forecasts(col("level"), col("step") + 1, col("phase_median"))
    forecast = when(col("stalled"), col("baseline")).otherwise(
        array(*models)[col("choice")]
    )
    return features.select(
        "id",
        timestamp_millis(col("step") * grid.size_ms + split_ms).alias("window_start"),
        col("value").alias("actual"),
        "baseline",
        coalesce(forecast, "baseline").alias("forecast"),
    )


def _estimate_window_count(points: DataFrame, grid: Grid) -> int:
    """Estimate the total number of windows across all series."""
    first_ms = greatest(F.min("time_us") / 1000, lit(grid.start_ms))
    lengths = points.groupBy("id").agg(
        ((grid.end_ms - first_ms) / grid.size_ms).alias("length")
    )
    return round(lengths.filter(col("length") > 0).agg(F.sum("length")).first()[0] or 0)


def _candidate_forecasts(
    level: Column, steps: Column, seasonal: Column
) -> list[Column]:
    """Return the naive, median, trend and seasonal forecasts ``steps`` windows after ``level``."""
    return [
        level,
        col("median"),
        level + steps * zeroifnull("slope"),
        coalesce(seasonal, level),
    ]


def _phase() -> Column:
    return pmod("step", "period")


def _with_flat_run_length(windows: DataFrame, grid: Grid) -> DataFrame:
    """Add ``pause``, the number of windows since the value last changed within its block."""
    window_spec = grid.in_order("step")
    has_changed = ~F.lag("value").over(window_spec).eqNullSafe(col("value"))
    with_run_starts = windows.withColumn("pause", when(has_changed, col("step")))
    return with_run_starts.withColumn(
        "pause", col("step") - F.max("pause").over(window_spec)
    )


def _profiles(history: DataFrame, least_history: int) -> DataFrame:
    """Compute summary statistics for the series eligible for forecasting.

    A series is ``stalled`` if it ends in a flat run at least as long as any earlier one.
    """
    stats = history.groupBy("id").agg(
        count("*").alias("length"),
        (F.min("value") < F.max("value")).alias("varies"),
        max_by("value", "step").alias("baseline"),
        (max_by("pause", "step") >= greatest(F.max("pause"), lit(1))).alias("stalled"),
        percentile_approx("value", [0.1, 0.5, 0.9]).alias("deciles"),
    )
    p10, median, p90 = (col("deciles")[i] for i in range(3))
    eligible = stats.filter(col("varies") & (col("length") >= least_history))
    return eligible.withColumns({"median": median, "spread": p90 - p10}).drop("deciles")


def _mask_spikes(history: DataFrame, series: DataFrame) -> DataFrame:
    """Join the per-series statistics and add ``calm``, the value with spikes set to null."""
    is_spike = (col("spread") > 0) & (
        F.abs(col("value") - col("median")) > 2 * col("spread")
    )
    return join_stored(history, series, ["id"]).withColumn(
        "calm", when(~is_spike, col("value"))
    )


def _fit_trend_and_period(despiked: DataFrame, longest_cycle: int) -> DataFrame:
    """Estimate each series' ``level`` (last non-spike value), ``slope`` and ``period``, if any.

    The period is the lag with the highest autocovariance after it first turns negative, and must
    fit into the history three times. Autocovariances are summed over blocks.
    """

    def compute_autocovariance(block: pa.Table) -> pa.Table:
        deviations = block.sort_by("step")["deviation"].to_numpy()
        spectrum = np.fft.rfft(deviations, 1 << (2 * len(block)).bit_length())
        lags = np.arange(
            min(len(block), block["length"][0].as_py() // 3, longest_cycle + 1)
        )
        sums = np.fft.irfft(np.abs(spectrum) ** 2)[lags]
        return pa.table(
            {"id": pa.repeat(block["id"][0], len(lags)), "lag": lags, "sum": sums}
        )

    trends = despiked.groupBy("id").agg(
        max_by("calm", when(isnotnull("calm"), col("step"))).alias("level"),
        regr_slope("calm", "step").alias("slope"),
    )
    deviation = zeroifnull(
        col("calm") - avg("calm").over(Window.partitionBy("id", "block"))
    )
    first_negative_lag = F.min(when(col("sum") < 0, col("lag"))).over(
        Window.partitionBy("id")
    )
    periods = (
        despiked.select("id", "block", "step", "length", deviation.alias("deviation"))
        .groupBy("id", "block")
        .applyInArrow(compute_autocovariance, "id string, lag bigint, sum double")
        .groupBy("id", "lag")
        .agg(F.sum("sum").alias("sum"))
        .withColumn("first_dip", first_negative_lag)
        .filter(col("lag") >= col("first_dip"))
        .groupBy("id")
        .agg(max_by("lag", struct("sum", -col("lag"))).alias("period"))
    )
    return trends.join(periods, "id", "left")


def _deviation() -> Column:
    return (col("calm") - col("median")).alias("deviation")


def _to_dense_array(rows: pa.Table, start: int, size: int) -> np.ndarray:
    """Return the deviations for ``size`` steps from ``start``, with NaN for missing steps."""
    values = np.full(size, np.nan)
    values[rows["step"].to_numpy() - start] = rows["deviation"].to_numpy()
    return values


def _compute_lagged_sums(
    x: np.ndarray, y: np.ndarray, num_lags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the products and the squares of non-missing ``(x[i], y[i + lag])`` pairs for each lag."""
    fft_size = 1 << (len(x) + max(len(y), num_lags)).bit_length()

    def correlate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = (
            np.fft.rfft(np.nan_to_num(signal), fft_size) for signal in (left, right)
        )
        return np.fft.irfft(left.conj() * right)[:num_lags]

    return correlate(x, y), correlate(x**2, np.isfinite(y)) + correlate(
        np.isfinite(x), y**2
    )


def _find_candidate_lag_ranges(
    despiked: DataFrame, grid: Grid, longest_cycle: int
) -> DataFrame:
    """Find lag ranges ``[first, last]`` that may contain a period longer than ``longest_cycle``.

    Each series is downsampled to the size of one block by averaging. The ranges cover the long lag
    with the lowest mismatch, the smallest fraction of that lag with a comparable mismatch, and the
    period found within blocks, which the other candidates have to beat.
    """
    stride = grid.block_count

    def find_ranges(downsampled: pa.Table) -> pa.Table:
        steps = downsampled["step"].to_numpy()
        max_lag = downsampled["length"][0].as_py() // 3
        values = _to_dense_array(downsampled, steps.min(), np.ptp(steps) + 1)
        values -= np.nanmean(values)
        products, squares = _compute_lagged_sums(values, values, max_lag // stride + 1)
        lags = np.flatnonzero(np.logical_or.accumulate(products < 0))
        ranges = set()
        lags = lags[(lags + 1) * stride > longest_cycle]
        if len(lags):
            similarity = np.divide(
                2 * products, squares, np.zeros(len(squares)), where=squares > 0
            )
            mismatch = 1 - similarity
            best_lag = lags[similarity[lags].argmax()]
            harmonics = np.rint(
                best_lag / np.arange(1, best_lag // lags[0] + 1)
            ).astype(int)
            matches = harmonics[
                _MARGIN * mismatch[harmonics] <= mismatch[best_lag] + mismatch[1]
            ]
            for lag in (best_lag, matches.min(initial=best_lag)):
                ranges.add(
                    (max(2, (lag - 2) * stride), min(max_lag, (lag + 2) * stride))
                )
            if period := downsampled["period"][0].as_py():
                ranges.add((period, period))
        first, last = np.array(sorted(ranges), np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "id": pa.repeat(downsampled["id"][0], len(first)),
                "first": first,
                "last": last,
            }
        )

    return (
        despiked.dropna(subset="calm")
        .groupBy("id", "length", "period", floor(col("step") / stride).alias("step"))
        .agg(avg(_deviation()).alias("deviation"))
        .groupBy("id")
        .applyInArrow(find_ranges, "id string, first bigint, last bigint")
    )


def _select_best_lags(
    despiked: DataFrame, candidates: DataFrame, grid: Grid
) -> DataFrame:
    """Select each series' candidate ``lag`` with the lowest mismatch at full resolution.

    Each chunk of the history is compared with the later windows covered by a lag range. A range's
    best lag must beat shorter ranges' by ``_MARGIN``, since multiples of a period fit equally well.
    """
    size = grid.block_windows

    def compute_chunk_sums(rows: pa.Table) -> pa.Table:
        first, last, chunk = (
            rows[name][0].as_py() for name in ("first", "last", "piece")
        )
        lags = np.arange(first, last + 1)
        is_shifted = rows["is_late"].to_numpy()
        base = _to_dense_array(rows.filter(~is_shifted), chunk * size, size)
        shifted = _to_dense_array(
            rows.filter(is_shifted), chunk * size + first, size + last - first
        )
        keys = [pa.repeat(rows[name][0], len(lags)) for name in ("id", "first")]
        names = ["id", "first", "lag", "products", "squares"]
        return pa.table(
            [*keys, lags, *_compute_lagged_sums(base, shifted, len(lags))], names=names
        )

    def get_chunk_index(lag_col: str) -> Column:
        return floor(
            (col("step") - when(col("is_late"), col(lag_col)).otherwise(0)) / size
        )

    deviations = despiked.dropna(subset="calm").select("id", "step", _deviation())
    schema = "id string, first bigint, lag bigint, products double, squares double"
    return (
        join_stored(deviations, candidates, ["id"])
        .withColumn("is_late", explode(lit([False, True])))
        .withColumn(
            "piece",
            explode(sequence(get_chunk_index("last"), get_chunk_index("first"))),
        )
        .groupBy("id", "first", "last", "piece")
        .applyInArrow(compute_chunk_sums, schema)
        .groupBy("id", "first", "lag")
        .agg(
            (1 - try_divide(2 * F.sum("products"), F.sum("squares"))).alias("mismatch")
        )
        .groupBy("id", "first")
        .agg(
            min_by("lag", "mismatch").alias("lag"), F.min("mismatch").alias("mismatch")
        )
        .withColumn("least", F.min("mismatch").over(Window.partitionBy("id")))
        .filter(_MARGIN * col("mismatch") <= col("least") + _TIE)
        .groupBy("id")
        .agg(F.min("lag").alias("lag"))
    )


def _compute_seasonal_profiles(with_phase: DataFrame) -> DataFrame:
    """Compute the sum, count and median of non-spike values per phase of each periodic series."""
    return (
        with_phase.dropna(subset="phase")
        .groupBy("id", "phase")
        .agg(
            F.sum("calm").alias("phase_sum"),
            count("calm").alias("phase_count"),
            percentile_approx("calm", 0.5).alias("phase_median"),
        )
    )


def _select_best_models(fitted: DataFrame, grid: Grid, horizon: int) -> DataFrame:
    """Return the index of each series' lowest-error model under rolling-origin evaluation."""
    steps_ahead = pmod("step", lit(horizon)) + 1
    preceding = grid.in_order("step").rowsBetween(Window.unboundedPreceding, -1)
    origin = F.last(when(steps_ahead == horizon, col("calm")), ignorenulls=True).over(
        preceding
    )
    leave_one_out_mean = try_divide(
        col("phase_sum") - col("calm"), col("phase_count") - 1
    )
    models = _candidate_forecasts(col("origin"), steps_ahead, leave_one_out_mean)
    naive_error, *other_errors = (F.sum(F.abs(model - col("calm"))) for model in models)
    errors = array(_MARGIN * naive_error, *other_errors)
    best_model = (array_position(errors, array_min(errors)) - 1).alias("choice")
    return (
        fitted.withColumn("origin", origin)
        .dropna(subset="origin")
        .groupBy("id")
        .agg(best_model)
    )
