"""Test sequential, iterative and approximate analytics against Python references or error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, stddev_pop
from pytest import approx

from evenstep import Grid, resample, to_points
from evenstep.analytics import forecast, moving, similarity, sketches
from evenstep.analytics.despike import clip_spikes
from evenstep.analytics.shapes import cluster_profiles
from evenstep.cli import get_builtin_queries
from evenstep.operators import deadband
from evenstep.operators.points import flag_half_sample
from evenstep.plans import analysis, series
from evenstep.plans.data import DataFolder
from evenstep.session import configured
from tests import plain
from tests.support import assert_results_equal, collect_sorted_rows
from tests.tables import SECOND, breakpoints, points, reading, write_folder

MINUTE = 60 * SECOND


@pytest.fixture(scope="module")
def generated_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def awkward_windows(awkward_dir):
    return plain.resample_series(awkward_dir)


def assert_rows(result_df, expected):
    """Assert that rows match, with a float tolerance because summation order can vary."""

    def approx_if_float(value):
        return approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value

    assert collect_sorted_rows(result_df) == [
        tuple(map(approx_if_float, row)) for row in sorted(expected)
    ]


def assert_rank(estimate, values, percent, error_percent):
    values, one_percent = sorted(values), len(values) / 100
    assert (
        bisect_left(values, estimate - 1e-9)
        <= (percent + error_percent) * one_percent + 1
    )
    assert (
        bisect_right(values, estimate + 1e-9)
        >= (percent - error_percent) * one_percent - 1
    )
    assert min(abs(value - estimate) for value in values) <= 1e-9


def test_deadband_matches_sequential_reference(spark, awkward_dir, any_limits):
    assert collect_sorted_rows(series.deadband_compress(spark, awkward_dir)) == sorted(
        (series_id, *point)
        for series_id, readings in plain.read_series(awkward_dir).items()
        for point in plain.apply_deadband(readings, series.DEADBAND)
    )


@pytest.fixture(params=[7, 10_000])
def any_batch_size(request, spark):
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


@pytest.mark.parametrize("band", [0.0, 2.0])
@pytest.mark.usefixtures("any_batch_size")
def test_deadband_is_exact_when_slices_depend_on_initial_state(
    spark, tiny_limits, band
):
    rng, steps = random.Random(3), range(1_500)
    signals = {
        "walk": accumulate(rng.choice([-0.25, 0.25]) for _ in steps),
        "creep": (step / 64 for step in steps),
        "jitter": (rng.uniform(0, 2.2) for _ in steps),
        "swell": (step / 300 * (-1) ** step for step in steps),
    }
    readings_by_id = {
        series_id: list(enumerate(signal)) for series_id, signal in signals.items()
    }
    points_df = points(
        spark,
        [
            (series_id, *point)
            for series_id, readings in readings_by_id.items()
            for point in readings
        ],
    )
    assert collect_sorted_rows(deadband.compress(points_df, band)) == sorted(
        (series_id, *point)
        for series_id, readings in readings_by_id.items()
        for point in plain.apply_deadband(readings, band)
    )


def test_sampling_is_unbiased_and_deterministic(spark, data_root):
    folder = str(data_root / "sf0.01")
    breakpoints_df = DataFolder(spark, folder).breakpoints()
    assert_results_equal(
        flag_half_sample(breakpoints_df.repartition(3)),
        series.thin_points(spark, folder),
    )
    flagged_rows = set(
        collect_sorted_rows(flag_half_sample(breakpoints_df).drop("data"))
    )
    assert len(flagged_rows) == len({row[:2] for row in flagged_rows})
    flags_by_group = defaultdict(list)
    for series_id, time_us, is_sampled in flagged_rows:
        for group in (None, series_id, time_us // MINUTE):
            flags_by_group[group].append(is_sampled)
    for flags in flags_by_group.values():
        assert abs(sum(flags) - len(flags) / 2) <= 3 * math.sqrt(len(flags))


@pytest.mark.parametrize("length", [1, 7])
def test_rolling_stats_use_exact_window_length(
    spark, awkward_dir, awkward_windows, length
):
    expected = []
    for series_id, windows in awkward_windows.items():
        values = list(windows.values())
        for index, start_us in enumerate(windows):
            frame = values[: index + 1][-length:]
            expected.append((series_id, start_us, fmean(frame), min(frame), max(frame)))
    points_df = DataFolder(spark, awkward_dir).points()
    stats_df = moving.compute_rolling_stats(points_df, Grid.covering(points_df), length)
    assert_rows(stats_df.drop("value", "delta"), expected)


@pytest.mark.parametrize("alpha", [0.1, 0.9])
def test_exponential_smoothing_matches_recurrence(
    spark, awkward_dir, awkward_windows, any_limits, alpha
):
    expected = []
    for series_id, windows in awkward_windows.items():
        smoothed = accumulate(
            windows.values(), lambda acc, x: alpha * x + (1 - alpha) * acc
        )
        expected += [
            (series_id, *window, level)
            for window, level in zip(windows.items(), smoothed)
        ]
    points_df = DataFolder(spark, awkward_dir).points()
    assert_rows(
        moving.smooth_exponentially(points_df, Grid.covering(points_df), alpha),
        expected,
    )


def test_smoothing_query_uses_alpha_of_one_tenth(spark, tmp_path):
    rows = [reading("A", 0, 0), reading("A", 1, 200), reading("A", 2, 200)]
    smoothed_df = analysis.exponential_smoothing(
        spark, write_folder(tmp_path, breakpoints=rows)
    )
    assert [row[2:] for row in collect_sorted_rows(smoothed_df)] == [
        (0, 0),
        (100, approx(10)),
        (200, approx(29)),
    ]


def test_dominant_periods_match_naive_dft(spark, awkward_dir, awkward_windows):
    expected = []
    for series_id, windows in awkward_windows.items():
        values = np.array(list(windows.values()))
        size = len(windows)
        if size >= 6 and np.ptp(values):
            phases = np.outer(range(1, size // 2 + 1), range(size)) / size
            powers = abs(np.exp(-2j * np.pi * phases) @ (values - values.mean())) ** 2
            shares = dict(enumerate(powers / powers.sum(), start=1))
            for rank in (1, 2, 3):
                k = min(k for k in shares if shares[k] >= max(shares.values()) - 1e-9)
                expected.append((series_id, rank, k, size / k, shares.pop(k)))
    assert_rows(analysis.dominant_periods(spark, awkward_dir), expected)


def assert_near_neighbours(neighbours_df, windows_df):
    """Assert that similarities are exact and at least 95% are within 0.02 of the optimum for their rank."""
    vectors = windows_df.toPandas().pivot(
        index="id", columns="window_start", values="value"
    )
    vectors = vectors[vectors.min(axis=1) < vectors.max(axis=1)]
    centred = vectors.sub(vectors.mean(axis=1), axis=0).fillna(0)
    unit_vectors = centred.div(np.linalg.norm(centred, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T
    rows = collect_sorted_rows(neighbours_df)
    assert [row[:2] for row in rows] == list(
        product(sorted(unit_vectors.index), range(1, 6))
    )
    assert len(
        {
            (series_id, neighbour_id)
            for series_id, _, neighbour_id, _ in rows
            if series_id != neighbour_id
        }
    ) == len(rows)
    assert [row[3] for row in rows] == approx(
        [similarities[a][b] for a, _, b, _ in rows], abs=1e-6
    )
    sorted_scores = {
        series_id: np.sort(similarities[series_id].drop(series_id))
        for series_id in similarities
    }
    assert (
        fmean(
            score >= sorted_scores[series_id][-rank] - 0.02
            for series_id, rank, _, score in rows
        )
        >= 0.95
    )


def test_similar_series_returns_nearest_neighbours(spark, awkward_dir):
    windows_df = resample(DataFolder(spark, awkward_dir).breakpoints())
    assert_near_neighbours(analysis.similar_series(spark, awkward_dir), windows_df)


def test_ivf_search_finds_neighbours_among_many_duplicates(spark):
    rng = np.random.default_rng(0)
    random_walks = rng.normal(size=(1_000, 30)).cumsum(axis=1)[
        np.arange(1_500).clip(max=999)
    ]
    rows = [
        reading(str(series_id), t, value)
        for (series_id, t), value in np.ndenumerate(random_walks)
    ]
    breakpoints_df = breakpoints(spark, rows)
    grid = Grid.covering(to_points(breakpoints_df))
    neighbours_df = similarity.find_nearest_series(
        to_points(breakpoints_df), grid, count=5, list_series=15
    )
    assert_near_neighbours(neighbours_df, resample(breakpoints_df))


def test_ivf_search_bounds_block_size_for_long_vectors(spark, monkeypatch):
    random_walks = np.random.default_rng(0).normal(size=(40, 30)).cumsum(axis=1)
    rows = [
        reading(str(series_id), 100 * t, value)
        for (series_id, t), value in np.ndenumerate(random_walks)
    ]
    breakpoints_df = breakpoints(spark, rows)
    grid = Grid.covering(to_points(breakpoints_df))
    original_best_members = similarity._best_members

    def checked_best_members(members, queries, width, count):
        if max(len(members), len(queries)) > 4:
            raise ValueError("a block holds more vectors than its limit")
        return original_best_members(members, queries, width, count)

    monkeypatch.setattr(similarity, "_best_members", checked_best_members)
    vector_bytes = 4 * grid.window_count
    limits = {
        "spark.evenstep.broadcastBytes": 2 * vector_bytes,
        "spark.evenstep.vectorBytes": 4 * vector_bytes,
    }
    with configured(spark, limits):
        neighbours_df = similarity.find_nearest_series(
            to_points(breakpoints_df), grid, count=5, list_series=8, probes=4
        )
    assert_near_neighbours(neighbours_df, resample(breakpoints_df))


def test_level_segments_match_exhaustive_split_search(
    spark, awkward_dir, awkward_windows, any_limits
):
    expected = []
    for series_id, windows in awkward_windows.items():
        window_starts = list(windows)
        values = list(windows.values())
        for start, end in plain.find_segment_bounds(
            values, least_windows=30, least_share=0.05
        ):
            expected.append(
                (series_id, window_starts[start], end - start, fmean(values[start:end]))
            )
    assert len(expected) > len(awkward_windows)
    assert_rows(analysis.level_segments(spark, awkward_dir), expected)


def test_sigma_clipping_is_independent_of_binning(spark, any_limits):
    rng = random.Random(4)
    samples = {
        "spiky": [rng.gauss(0, 1) for _ in range(300)] + [9.0, -40.0, 1e3, 1e6],
        "near a million": [1e6 + rng.random() for _ in range(50)] + [1e6 + 9],
        "stuck": [0.1] * 40,
        "stuck with a spike": [0.1] * 40 + [5.0],
        "exactly three deviations": [0.0] * 9 + [10.0],
        "single": [-2.5],
    }
    expected = []
    for series_id, values in samples.items():
        iterations, inliers = plain.sigma_clip(values, analysis.SPIKE_DEVIATIONS)
        counts = iterations, len(values) - len(inliers), len(inliers)
        expected.append(
            (series_id, *counts, fmean(inliers), min(inliers), max(inliers))
        )
    points_df = points(
        spark,
        [
            (series_id, 0, value)
            for series_id in samples
            for value in samples[series_id]
        ],
    )
    assert_rows(clip_spikes(points_df, analysis.SPIKE_DEVIATIONS), expected)


def test_sigma_clipping_counts_match_reference(spark, awkward_dir):
    counts_df = analysis.despike_baseline(spark, awkward_dir).select(
        "id", "rounds", "kept_points"
    )
    expected = {
        series_id: plain.sigma_clip(
            [value for _, value in readings], analysis.SPIKE_DEVIATIONS
        )
        for series_id, readings in plain.read_series(awkward_dir).items()
    }
    assert_rows(
        counts_df,
        [
            (series_id, iterations, len(inliers))
            for series_id, (iterations, inliers) in expected.items()
        ],
    )


def test_forecasts_beat_naive_baseline_on_holdout(spark, generated_dir):
    values_by_id = {
        series_id: list(windows.values())
        for series_id, windows in plain.resample_series(generated_dir).items()
    }
    histories = {
        series_id: values[:-60]
        for series_id, values in values_by_id.items()
        if len(values) >= 360 and np.ptp(values[:-60])
    }
    rows = collect_sorted_rows(analysis.forecast_last_minute(spark, generated_dir))
    series_ids, _, actual, baseline, predicted = map(np.array, zip(*rows))
    assert Counter(row[0] for row in rows) == dict.fromkeys(histories, 60)
    assert actual == approx(
        [
            value
            for series_id in sorted(histories)
            for value in values_by_id[series_id][-60:]
        ]
    )
    assert baseline == approx([histories[series_id][-1] for series_id in series_ids])
    stddev = np.array([np.std(histories[series_id]) for series_id in series_ids])
    assert np.sum(abs(predicted - actual) / stddev) < 0.95 * np.sum(
        abs(baseline - actual) / stddev
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_naive_baseline_at_scale(spark, data_root, scale):
    data = DataFolder(spark, str(data_root / scale))
    forecast_df = analysis.forecast_last_minute(spark, data.path)
    holdout_start = forecast_df.agg(F.min("window_start")).scalar()
    history_df = resample(data.breakpoints()).where(col("window_start") < holdout_start)
    joined_df = forecast_df.join(
        history_df.groupBy("id").agg(stddev_pop("value").alias("spread")), "id"
    )
    error_ratio = (
        "sum(abs(forecast - actual) / spread) / sum(abs(baseline - actual) / spread)"
    )
    assert joined_df.selectExpr(error_ratio).first()[0] < 0.95


def test_backtest_does_not_leak_holdout_data(spark, awkward_dir):
    points_df = DataFolder(spark, awkward_dir).points()
    grid = Grid.covering(points_df)
    history_df = points_df.where(points_df.time_us < grid.end_ms * 1000 - MINUTE)
    with_holdout_df, without_holdout_df = (
        forecast.backtest_forecasts(input_df, grid, horizon=60, least_history=300).drop(
            "actual"
        )
        for input_df in (points_df, history_df)
    )
    assert not without_holdout_df.isEmpty()
    assert_results_equal(with_holdout_df, without_holdout_df)


def compute_forecasts(spark, signals, **options):
    """Return ``(actual, baseline, forecast)`` arrays for the last minute of each 1 Hz signal."""
    rows = [
        reading(series_id, *point)
        for series_id in signals
        for point in enumerate(signals[series_id])
    ]
    points_df = to_points(breakpoints(spark, rows))
    results = collect_sorted_rows(
        forecast.backtest_forecasts(
            points_df, Grid.covering(points_df), 60, 300, **options
        )
    )
    return {
        series_id: np.array([row[2:] for row in results if row[0] == series_id]).T
        for series_id in signals
    }


def test_forecast_handles_cycles_trends_spikes_and_stalled_sensors(spark):
    seconds = np.arange(1_260.0)
    sawtooth = seconds % 240
    spiked = np.where(seconds == 1_198, 1e6, sawtooth)
    stalled = np.where(seconds < 1_170, sawtooth, 7)
    signals = {"saw": sawtooth, "spiked": spiked, "stalled": stalled, "trend": seconds}
    for series_id, (actual, _, predicted) in compute_forecasts(spark, signals).items():
        assert predicted == approx(actual, rel=0.001 if series_id == "trend" else 1e-6)


@pytest.mark.parametrize(
    "options", [{}, {"longest_cycle": 2_000}], ids=["whole", "in blocks"]
)
def test_forecast_learns_long_period_from_hours_of_history(spark, options):
    forecasts = compute_forecasts(
        spark, {"slow": np.arange(6 * 3_600.0) % 1_800}, **options
    )
    actual, baseline, predicted = forecasts["slow"]
    assert abs(predicted - actual).sum() < 0.05 * abs(baseline - actual).sum()


def test_forecast_detects_exact_period_longer_than_block_size(spark):
    seconds = np.arange(12_000.0)
    sine_wave = np.sin(2 * np.pi * (seconds % 3_001) / 3_001)
    signals = {"saw": seconds % 1_801, "wave": sine_wave, "short": seconds % 241}
    for actual, _, predicted in compute_forecasts(
        spark, signals, longest_cycle=500
    ).values():
        assert predicted == approx(actual, abs=1e-6)


@pytest.mark.parametrize("folder", ["awkward_dir", "generated_dir"])
def test_clustering_converges_and_improves_on_initial_centroids(spark, request, folder):
    folder = request.getfixturevalue(folder)
    profiles_by_id = plain.compute_shape_profiles(plain.read_series(folder), MINUTE)
    series_ids, labels, distances = zip(
        *collect_sorted_rows(analysis.series_shape_clusters(spark, folder))
    )
    assert list(series_ids) == sorted(profiles_by_id) and set(labels) <= set(range(6))
    profiles = np.array([profiles_by_id[series_id] for series_id in series_ids])
    means = {label: profiles[np.equal(labels, label)].mean(axis=0) for label in labels}

    def compute_min_squared_distances(centroids):
        return np.min(
            [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )

    assert distances == approx(
        ((profiles - [means[label] for label in labels]) ** 2).sum(axis=1)
    )
    assert (
        np.isclose(distances, compute_min_squared_distances(means.values())).mean()
        >= 0.99
    )
    assert sum(distances) <= compute_min_squared_distances(profiles[:6]).sum()


def test_identical_profiles_form_one_cluster(spark):
    profiles_df = spark.range(999).select("id", lit([0.1, -0.7, 0.6]).alias("profile"))
    clustered_df = cluster_profiles(
        profiles_df.withColumn("id", col("id").cast("string")), clusters=6
    )
    summary_df = clustered_df.agg(count_distinct("cluster_no"), F.max("distance"))
    assert summary_df.first() == (1, approx(0))


def test_value_quantiles_are_within_rank_error(spark, awkward_dir, awkward_windows):
    rows = collect_sorted_rows(analysis.approx_value_quantiles(spark, awkward_dir))
    assert len(rows) == 3 * len(awkward_windows)
    for series_id, percent, count, estimate in rows:
        assert count == len(awkward_windows[series_id])
        assert_rank(
            estimate, awkward_windows[series_id].values(), percent, error_percent=1
        )


def test_delay_quantiles_are_within_rank_error(spark, data_root):
    folder = str(data_root / "sf0.01")
    delays = defaultdict(list)
    for _, data, event_us, ingest_us, batch_no in collect_sorted_rows(
        DataFolder(spark, folder).breakpoints()
    ):
        if data is not None and math.isfinite(data):
            delays[batch_no].append(ingest_us - event_us)
    rows = collect_sorted_rows(analysis.approx_delay_quantiles(spark, folder))
    assert len(rows) == 3 * len(delays)
    for batch_no, percent, count, estimate in rows:
        assert count == len(delays[batch_no])
        assert_rank(estimate, delays[batch_no], percent, error_percent=0.1)


def test_approx_series_counts_are_accurate_across_long_gaps(spark):
    minutes = [-5_000, -1, 0, 1, 9_000]
    series_index = col("id") % 20_000
    minute_index = (col("id") / 20_000).cast("int")
    points_df = spark.range(100_000).select(
        (series_index + minute_index * 10_000).cast("string").alias("id"),
        (lit(minutes)[minute_index].cast("bigint") * MINUTE).alias("time_us"),
    )
    assert collect_sorted_rows(sketches.count_series(points_df.union(points_df))) == [
        (
            minute * MINUTE,
            40_000,
            approx(20_000, rel=0.03),
            approx(20_000 + 10_000 * n, rel=0.03),
        )
        for n, minute in enumerate(minutes)
    ]


def test_series_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    ids_by_minute = defaultdict(list)
    for series_id, readings in plain.read_series(awkward_dir).items():
        for time_us, _ in readings:
            ids_by_minute[time_us // MINUTE * MINUTE].append(series_id)
    minutes = sorted(ids_by_minute)
    cumulative_ids = accumulate(
        (set(ids_by_minute[minute]) for minute in minutes), set.union
    )
    assert collect_sorted_rows(analysis.approx_active_series(spark, awkward_dir)) == [
        (
            minute,
            len(ids_by_minute[minute]),
            len(set(ids_by_minute[minute])),
            len(series_ids),
        )
        for minute, series_ids in zip(minutes, cumulative_ids)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "thin_points",
        "deadband_compress",
        "exponential_smoothing",
        "level_segments",
        "dominant_periods",
        "similar_series",
        "despike_baseline",
        "forecast_last_minute",
        "series_shape_clusters",
        "approx_value_quantiles",
        "approx_delay_quantiles",
        "approx_active_series",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert get_builtin_queries()[name](spark, empty_dir).collect() == []
