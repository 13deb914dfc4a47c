"""Unoptimized Python reference implementations for results that SQL cannot express."""

import math
from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pyarrow.parquet as pq

from tests.support import collect_sorted_rows
from tests.tables import SECOND


def read_series(data_dir):
    """Read the finite points in a data directory as ``{id: [(time_us, value), ...]}``, sorted."""
    table = pq.read_table(
        f"{data_dir}/breakpoints.parquet", columns=["id", "event_time", "data"]
    )
    series = defaultdict(list)
    for series_id, time_us, value in collect_sorted_rows(table):
        if value is not None and math.isfinite(value):
            series[series_id].append((time_us, value))
    return series


def members(points, start_us, size_us=SECOND, max_idle_us=math.inf):
    """Return the values in a window, plus the value carried forward into it, if any."""
    in_window = [
        value for time_us, value in points if start_us <= time_us < start_us + size_us
    ]
    preceding = [
        point for point in points if start_us - max_idle_us <= point[0] < start_us
    ]
    return in_window + [max(preceding)[1]] if preceding else in_window


def resample_series(data_dir):
    """Resample each series to one-second windows and return ``{id: {start_us: value}}``."""
    series = read_series(data_dir)
    last_us = max(points[-1][0] for points in series.values())
    return {
        series_id: {
            start_us: fmean(members(points, start_us))
            for start_us in range(points[0][0] // SECOND * SECOND, last_us + 1, SECOND)
        }
        for series_id, points in series.items()
    }


def apply_deadband(points, band):
    retained = []
    for time_us, value in dict(sorted(points)).items():
        if not retained or abs(value - retained[-1][1]) > band:
            retained.append((time_us, value))
    return retained


def sigma_clip(values, num_sigmas):
    """Return the number of clipping passes that removed outliers, and the remaining values."""
    passes = 0
    while min(values) < max(values):
        mean, threshold = fmean(values), num_sigmas * pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= threshold]
        if len(inliers) == len(values):
            break
        passes, values = passes + 1, inliers
    return passes, values


def find_segment_bounds(values, least_windows, least_share):
    """Return the half-open ``(start, end)`` bounds of each segment found by binary segmentation."""
    values = np.array(values)

    def cost(start, end):
        return values[start:end].var() * (end - start)

    def split(start, end):
        candidates = range(start + least_windows, end - least_windows + 1)
        gains = {
            i: cost(start, end) - cost(start, i) - cost(i, end) for i in candidates
        }
        best_gain = max(gains.values(), default=0)
        if not np.ptp(values) or best_gain <= least_share * cost(0, len(values)):
            return [(start, end)]
        change_point = min(i for i in candidates if gains[i] >= best_gain * (1 - 1e-9))
        return split(start, change_point) + split(change_point, end)

    return split(0, len(values))


def compute_shape_profiles(series, size_us):
    """Return ``{id: z-normalized closing value of each window}`` for non-constant series."""
    first_us = min(points[0][0] for points in series.values()) // size_us * size_us
    last_us = max(points[-1][0] for points in series.values())
    profiles = {}
    for series_id, points in series.items():
        deduplicated = list(dict(points).items())
        ends = range(first_us + size_us, last_us + size_us + 1, size_us)
        closing_points = [
            max((p for p in deduplicated if p[0] < end), default=deduplicated[0])
            for end in ends
        ]
        closing_values = np.array([value for _, value in closing_points])
        if np.ptp(closing_values):
            profiles[series_id] = (
                closing_values - closing_values.mean()
            ) / closing_values.std()
    return profiles
