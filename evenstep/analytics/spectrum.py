"""Find each series' dominant frequencies using the discrete Fourier transform."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from evenstep.operators.grid import Grid
from evenstep.operators.resample import resample_points
from evenstep.settings import SECOND_MS, TASK_ROWS

# Power shares within this tolerance of the maximum are tied; the lowest frequency ranks first.
_TIE_TOLERANCE = 1e-9


def apply_per_series(
    points: DataFrame,
    grid: Grid,
    func: Callable[[np.ndarray], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each series' resampled values in time order.

    Returns ``id`` plus the columns in ``output_schema``. Intended for algorithms that need a whole
    series in memory. ``func`` receives one value per window regardless of the number of points.
    Raises ``ValueError`` if the grid's window count exceeds the per-task row limit.
    """
    if grid.window_count > TASK_ROWS.get(points.sparkSession):
        raise ValueError(
            f"{grid.window_count:,} windows exceed {TASK_ROWS.key}; use longer ones"
        )

    def apply_to_group(windows: pa.Table) -> pa.Table:
        result = func(
            windows["value"].to_numpy()[np.argsort(windows["window_ms"].to_numpy())]
        )
        return result.add_column(0, "id", pa.repeat(windows["id"][0], len(result)))

    windows = resample_points(
        points, replace(grid, block_windows=grid.window_count or 1)
    )
    grouped = windows.select("id", "window_ms", "value").groupBy("id")
    return grouped.applyInArrow(apply_to_group, f"id string, {output_schema}")


def find_dominant_frequencies(points: DataFrame, grid: Grid, count: int) -> DataFrame:
    """Return each series' top ``count`` frequencies by share of power, ranked in ``rank_no``.

    ``cycles`` is the number of cycles over the length of the series. Constant series and series
    with fewer than ``count`` frequencies are excluded.
    """

    def rank_frequencies(values: np.ndarray) -> pa.Table:
        cycles, shares = [], np.zeros(1)
        if len(values) >= 2 * count and np.ptp(values):
            # Normalise to preserve precision; offset and scale do not affect the power shares.
            powers = np.abs(np.fft.rfft((values - values[0]) / np.ptp(values))[1:]) ** 2
            shares = np.append(-np.inf, powers / powers.sum())
            remaining = shares.copy()
            for _ in range(count):
                cycles.append(np.argmax(remaining >= remaining.max() - _TIE_TOLERANCE))
                remaining[cycles[-1]] = -np.inf
        cycles = np.array(cycles, np.int64)
        return pa.table(
            {
                "rank_no": np.arange(1, len(cycles) + 1, dtype=np.int32),
                "cycles": cycles,
                "period_seconds": len(values) * grid.size_ms / SECOND_MS / cycles,
                "share": shares[cycles],
            }
        )

    output_schema = "rank_no int, cycles bigint, period_seconds double, share double"
    return apply_per_series(points, grid, rank_frequencies, output_schema)
