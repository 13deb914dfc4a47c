"""Scalability tests for the operators: physical plans and partition balance under data skew."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lead,
    lit,
    repeat,
    spark_partition_id,
    when,
)
from pyspark.sql.functions import col

from evenstep.analytics import forecast
from evenstep.jobs import maintenance
from evenstep.operators import requests
from evenstep.operators.changes import find_episodes_above, build_value_history
from evenstep.operators.curves import number_rows
from evenstep.operators.deadband import compress
from evenstep.operators.fill import compute_time_weighted_mean
from evenstep.operators.grid import Grid
from evenstep.operators.joins import join_lookup, join_salted, share_count
from evenstep.operators.lateness import flag_late_arrivals
from evenstep.operators.repeat import repeat_rows
from evenstep.operators.resample import resample
from evenstep.operators.slices import (
    Slicing,
    lead_monotonic,
    min_after,
    previous,
    sum_before,
)
from evenstep.plans import resampling, resampling_sql
from evenstep.session import configured, parallelism
from evenstep.settings import (
    BROADCAST_BYTES,
    PARTITION_ROWS,
    SHARD_ROWS,
    SLICE_ROWS,
    TASK_ROWS,
)
from evenstep.sources.tables import write_table
from evenstep.streaming.cells import unpack
from evenstep.streaming.changes import assign_lanes
from evenstep.streaming.layout import ShardLayout, Outlook
from evenstep.streaming.shards import build_salted_cells
from tests.support import assert_results_equal, run_sql
from tests.tables import RECENT_US, breakpoints, reading, write_folder

NUM_ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def unmerged(spark):
    """Disable AQE coalescing and use small slices so partitioning reflects that of a large table."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        SLICE_ROWS.key: 500,
    }
    with configured(spark, options):
        yield


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def make_skewed_points(spark, hot_time):
    """Generate points where a third belong to the ``hot`` series, timestamped by ``hot_time``."""
    n, is_hot = col("n"), col("n") % 3 == 0
    return (
        spark.range(0, NUM_ROWS, 1, 16)
        .toDF("n")
        .select(
            when(is_hot, "hot").otherwise((n % 997).cast("string")).alias("id"),
            when(is_hot, hot_time).otherwise(n * 1000).alias("time_us"),
            (n % 7).cast("double").alias("value"),
        )
    )


def get_max_group_share(df, *keys):
    counts_df = df.select(*keys).groupBy(*df.select(*keys).columns).count()
    return counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def task():
    return spark_partition_id().alias("task")


def get_max_task_rows(df):
    return df.groupBy(task()).count().agg(F.max("count")).first()[0]


def test_resample_plan_uses_partial_aggregation_and_two_shuffles(
    spark, awkward_dir, plan_of
):
    plan = plan_of(resampling.resample(spark, awkward_dir))
    operators = [
        name for name in extract_operators(plan) if name not in ("Project", "Filter")
    ]
    assert operators == [
        *("Scan", "HashAggregate", "Exchange", "HashAggregate"),
        *("Exchange", "Sort", "Window", "Generate", "AdaptiveSparkPlan"),
    ]
    assert "ReadSchema: struct<id:string,data:float,event_time:timestamp>" in plan


def test_backfill_pushes_down_upper_time_bound(spark, awkward_dir, plan_of):
    assert "LessThan(event_time" in plan_of(
        resampling.resample_range(spark, awkward_dir)
    )


@pytest.mark.parametrize("hot_time", ["n * 1000", "n"], ids=["steady", "burst"])
def test_hot_series_is_split_into_balanced_slices(spark, unmerged, hot_time):
    df = make_skewed_points(spark, expr(hot_time))
    slicing = Slicing.measure(df)
    assert slicing.hot_ids == ("hot",) and not slicing.has_flood
    assert get_max_group_share(slicing.assign(df), "id", "slice") < 2 / share_count(df)


def test_slices_respect_row_limit_at_low_parallelism(spark):
    df = make_skewed_points(spark, col("n") * 1000)
    with configured(spark, {TASK_ROWS.key: 200}):
        sliced_df = Slicing.measure(df).assign(df)
    assert (
        get_max_group_share(sliced_df, "id", "slice") * NUM_ROWS
        <= 200
        < NUM_ROWS / 3 / share_count(df)
    )


def test_strict_stream_salts_hot_series_by_its_volume(spark):
    with configured(spark, {SHARD_ROWS.key: 2_000}):
        workload = Outlook(series=1_000, batch_rows=NUM_ROWS, hot_share=1 / 3)
        layout = ShardLayout.choose(
            spark, workload, cell_ms=1_000, delay_ms=0, drops_late=True
        )
    points_df = (
        make_skewed_points(spark, col("n") * 1000)
        .select(layout.shard(), "*")
        .filter("id = 'hot'")
    )
    cells_per_salt = Counter()
    for row in build_salted_cells(points_df, layout).collect():
        cells_per_salt[row.salt] += len(unpack(row.parcel))
    assert layout.salts == 11 and max(cells_per_salt.values()) <= 3 * 2_000
    assert (
        get_max_group_share(assign_lanes(points_df, layout), "lane") * NUM_ROWS / 3
        <= 2_000
    )


def test_many_window_sizes_for_one_series_avoid_join_explosion(
    spark, tmp_path, monkeypatch
):
    rows = [reading("A", n * 0.0037 - 30, n % 13) for n in range(40_000)] + [
        reading("B", 1, 5)
    ]
    start_ms = RECENT_US // 1000 + 59_000
    request_rows = [
        (size, "A", start_ms, start_ms + 3 * size, size) for size in range(1, 501)
    ]
    request_rows += [
        (0, "A", start_ms - 10**6, start_ms, 700_000),
        (-1, "B", start_ms, start_ms, 1_000),
    ]
    data_dir = write_folder(tmp_path, breakpoints=rows, range_requests=request_rows)

    join_row_counts = []
    original_join = requests.join_stored

    def spy_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(requests, "join_stored", spy_join)
    result_df = resampling.resample_requests(spark, data_dir)
    assert_results_equal(result_df, run_sql(resampling_sql.RESAMPLE_REQUESTS, data_dir))
    joined_point_count, joined_partial_count = join_row_counts
    assert joined_point_count == 1 and joined_partial_count < 501 * len(rows) / 30


def test_row_numbering_distributes_duplicate_timestamps_across_tasks(
    spark, tiny_limits, unmerged
):
    df = make_skewed_points(spark, lit(5))
    assert Slicing.measure(df).has_flood
    numbered_df = number_rows(df).filter("id = 'hot'")
    assert sorted(numbered_df.toArrow()["seq_no"].to_pylist()) == list(
        range(1, NUM_ROWS // 3 + 1)
    )
    assert get_max_group_share(numbered_df, task()) < 2 / parallelism(spark)


@pytest.mark.parametrize("cuts_us", [(0,), (7, 8, 9, 30_000_000), (10**15,)])
def test_sliced_scan_matches_window_functions(spark, cuts_us):
    df = make_skewed_points(spark, col("n") * 1000)
    time_us = col("time_us")
    value = col("value")
    scan_specs = {
        "before": previous(time_us),
        "after": lead_monotonic(time_us),
        "total": sum_before(value),
        "least": min_after(value),
    }
    asc_window, desc_window = (
        Window.partitionBy("id").orderBy(key) for key in (time_us, -time_us)
    )
    window_exprs = {
        "before": lag(time_us).over(asc_window),
        "after": lead(time_us).over(asc_window),
        "total": F.sum(value).over(
            asc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "least": F.min(value).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    scanned_df = Slicing(("hot", "12"), cuts_us).scan(df, scan_specs)
    assert_results_equal(scanned_df.drop("slice"), df.withColumns(window_exprs))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key(spark, unmerged, how):
    df = make_skewed_points(spark, lit(5))
    lookup_df = df.filter("id != '12'").groupBy("id").agg(F.max("value").alias("peak"))
    joined_df = join_salted(df, lookup_df, ["id"], how)
    assert_results_equal(joined_df, df.join(lookup_df, "id", how))
    assert (
        get_max_group_share(
            joined_df.select("*", task()).filter("id = 'hot'"), "task", "peak"
        )
        < 0.5
    )


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        join_salted(
            spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(2_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_byte_limit(spark, plan_of, limit, join):
    lookup_df = spark.range(1).select("id", repeat(lit("x"), 1_500).alias("text"))
    with configured(spark, {BROADCAST_BYTES.key: limit}):
        assert join in extract_operators(
            plan_of(join_lookup(spark.range(10), lookup_df, ["id"]))
        )


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    repeated_df = repeat_rows(spark.range(1), lit(3_000_000), "n", spread_by=["id"])
    assert repeated_df.agg(count("*"), F.max("n")).first() == (3_000_000, 2_999_999)
    assert get_max_group_share(repeated_df, task()) < 2 / parallelism(spark)


@pytest.mark.parametrize("hot_time", ["n * 1000", "5L"], ids=["steady", "flood"])
def test_value_history_bounds_partition_size(spark, hot_time):
    df = make_skewed_points(spark, expr(hot_time))
    with configured(spark, {PARTITION_ROWS.key: 2_000}):
        history_df = build_value_history(df)
    assert get_max_task_rows(history_df) <= 2 * 2_000
    assert_results_equal(history_df, build_value_history(df))


def test_time_weighted_mean_bounds_partition_size(spark):
    df = make_skewed_points(spark, col("n") * 1000)
    with configured(spark, {PARTITION_ROWS.key: 2_000}):
        weighted_df = compute_time_weighted_mean(df)
    assert get_max_task_rows(weighted_df) <= 2 * 2_000
    assert_results_equal(weighted_df, compute_time_weighted_mean(df))


def test_deadband_compression_bounds_partition_size(spark):
    df = make_skewed_points(spark, col("n") * 1000)
    with configured(spark, {PARTITION_ROWS.key: 2_000}):
        compressed_df = compress(df, band=0.5)
    assert get_max_task_rows(compressed_df) <= 2 * 2_000
    assert_results_equal(compressed_df, compress(df, band=0.5))


def test_episode_detection_bounds_partition_size(spark):
    df = make_skewed_points(spark, col("n") * 1000)
    with configured(spark, {PARTITION_ROWS.key: 2_000}):
        episodes_df = find_episodes_above(df, limit=3)
    assert get_max_task_rows(episodes_df) <= 2_000
    assert_results_equal(episodes_df, find_episodes_above(df, limit=3))


def test_late_arrival_merge_shuffles_stored_windows_once(
    spark, tmp_path, plan_of, monkeypatch
):
    on_time = [
        reading(series_id, offset_s, 1)
        for series_id in "ABCDEFGH"
        for offset_s in (0, 50, 300)
    ]
    df = breakpoints(
        spark,
        [*on_time, *(reading(series_id, 20, 9, batch_no=1) for series_id in "CZ")],
    )
    path = str(tmp_path / "windows")
    arrivals_df = flag_late_arrivals(df)
    stale_df = maintenance.with_partition_columns(
        resample(df.filter("batch_no = 0")), 2
    )
    existing_df = write_table(stale_df, path, maintenance.PARTITIONS)
    operators = []
    original_replace_table = maintenance.replace_table

    def spy_replace_table(replacement_df, *args, **kwargs):
        operators.extend(extract_operators(plan_of(replacement_df)))
        return original_replace_table(replacement_df, *args, **kwargs)

    monkeypatch.setattr(maintenance, "replace_table", spy_replace_table)
    with configured(spark, {PARTITION_ROWS.key: 300}):
        merged_df = maintenance.merge_late_arrivals(
            existing_df, path, arrivals_df, Grid.covering(arrivals_df), 2
        )
    assert operators.count("Exchange") == operators.count("Scan") == 2
    assert_results_equal(merged_df.drop(*maintenance.PARTITIONS), resample(df))


def test_forecast_partitions_history_by_window_count_not_bytes(spark, monkeypatch):
    df = make_skewed_points(spark, col("n") * 1000)
    max_task_rows = []
    original_profiles = forecast._profiles

    def spy_profiles(history_df, least_history):
        max_task_rows.append(get_max_task_rows(history_df))
        return original_profiles(history_df, least_history)

    monkeypatch.setattr(forecast, "_profiles", spy_profiles)
    with configured(spark, {PARTITION_ROWS.key: 2_000}):
        forecasts_df = forecast.backtest_forecasts(
            df, Grid.covering(df), 5, least_history=20
        )
    assert max_task_rows[0] <= 2 * 2_000
    assert forecasts_df.count() == 5 * df.select("id").distinct().count()
