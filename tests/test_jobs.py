"""Tests for the output and idempotency of the batch jobs."""

import math
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    floor,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from evenstep import Binding, Grid, QualityError, require_sane, resample, schemas
from evenstep.jobs import drawing, maintenance, migration
from evenstep.operators import incremental
from evenstep.operators.incremental import Increment, flatten_state, nest_state
from evenstep.operators.lateness import flag_late_arrivals
from evenstep.operators.resample import as_window_table, resample_points
from evenstep.plans import resampling, series, upkeep
from evenstep.plans.data import DataFolder
from evenstep.quality.state import find_state_violations
from evenstep.quality.windows import require_even
from evenstep.session import configured
from evenstep.sources.commits import AppendTable, VersionedTable
from evenstep.sources.tables import to_camel_case_columns, write_table
from tests.support import assert_results_equal, collect_sorted_rows
from tests.tables import RECENT_US, SECOND, breakpoints, reading, table

VALID_WINDOWS = [("A", math.inf, n * SECOND, 1000, None) for n in range(-70, 70)]


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def windows(spark, rows):
    return spark.createDataFrame(table("stored_windows", rows))


def get_partition_dirs(df):
    return {path.split("/")[-2] for path in df.inputFiles()}


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        (("B", math.nan, 0, 1000, None), "1 nan"),
        (("B", None, 0, 1000, None), "1 null"),
        (("A", 1.0, -SECOND, 1000, None), "1 duplicate"),
        (("A", 1.0, 65 * SECOND, 5000, None), "1 duplicate"),
    ],
)
def test_quality_check_reports_violation_type(spark, extra, complaint):
    with pytest.raises(QualityError, match=complaint):
        require_sane(windows(spark, [*VALID_WINDOWS, extra]))


@pytest.mark.parametrize(
    "start_us", [1, 71 * SECOND], ids=["off the grid", "after a hole"]
)
def test_uneven_windows_pass_sanity_check_but_fail_spacing_check(spark, start_us):
    require_even(windows(spark, VALID_WINDOWS))
    uneven_df = windows(spark, [*VALID_WINDOWS, ("A", 1.0, start_us, 1000, None)])
    require_sane(uneven_df)
    with pytest.raises(QualityError):
        require_even(uneven_df)


def test_import_splits_rows_into_accepted_and_rejected(spark, data, tmp_path):
    paths = str(tmp_path / "accepted"), str(tmp_path / "rejected")
    maintenance.import_table(
        data.events(), Binding("event_type", "value", "ts"), *paths
    )
    accepted_df, rejected_df = map(spark.read.parquet, paths)
    assert accepted_df.dtypes == [
        ("id", "string"),
        ("data", "float"),
        ("event_time", "timestamp"),
    ]
    assert accepted_df.count() + rejected_df.count() == data.events().count()
    assert set(collect_sorted_rows(rejected_df.select("verdict"))) == {
        ("no_id",),
        ("no_time",),
        ("not_finite",),
    }


def test_incremental_runs_match_batch_and_are_idempotent(spark, data, tmp_path):
    state_table = VersionedTable(spark, str(tmp_path / "state"), schemas.FLAT_STATE)
    window_table = AppendTable(spark, str(tmp_path / "windows"), schemas.WINDOWS)
    df = data.breakpoints()
    batch_col = floor((unix_micros("event_time") - RECENT_US) / 2.2e8)
    for batch_no in (-1, 0, 0, 1):
        maintenance.run_increment(
            df.filter(batch_col == batch_no), batch_no, state_table, window_table
        )
    (boundary_ms,) = state_table.read().agg(F.max("next_start")).first()
    assert_results_equal(
        window_table.read(),
        resample(df).filter(unix_millis("window_start") < boundary_ms),
    )
    nested_df = nest_state(state_table.read())
    (hot_state,) = nested_df.filter("id = 'A'").collect()
    assert (
        hot_state.last_before
        and state_table.read().filter("id = 'A'").count()
        == len(hot_state.data_buffer) + 1
    )
    assert_results_equal(flatten_state(nested_df), state_table.read())
    assert find_state_violations(nested_df, window_table.read()).isEmpty()
    with pytest.raises(ValueError, match="too late"):
        maintenance.run_increment(df, -2, state_table, window_table)


def test_nested_state_has_one_row_per_series_with_millions_of_pending_readings(
    spark, data, tmp_path
):
    readings_df = spark.range(2_100_000).selectExpr(
        "IF(id < 10, 'B', 'A') id",
        "float(id % 7) data",
        f"timestamp_micros({RECENT_US} + id) event_time",
    )
    increment = Increment(flatten_state(data.saved_state().limit(0)), readings_df)
    state_df = write_table(nest_state(increment.next_state()), str(tmp_path / "state"))
    assert state_df.dtypes == data.saved_state().dtypes
    assert collect_sorted_rows(state_df.select("id", F.size("data_buffer"))) == [
        ("A", 2_099_990),
        ("B", 10),
    ]


def test_nest_state_rejects_oversized_buffer(data, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_NESTED_READINGS", 2)
    with pytest.raises(ValueError, match="too many readings"):
        nest_state(flatten_state(data.saved_state()))


def test_expiry_preserves_windows_from_cutoff_and_is_idempotent(data, tmp_path):
    path = str(tmp_path / "breakpoints")
    cutoff_ms = RECENT_US // 1000 + 200_000
    retained_df = write_table(data.breakpoints(), path)
    for expiry_ms in (cutoff_ms - 90_000, cutoff_ms, cutoff_ms):
        retained_df = maintenance.expire(retained_df, path, expiry_ms)
    assert_results_equal(
        retained_df, maintenance.apply_retention(data.breakpoints(), cutoff_ms)
    )
    assert retained_df.count() < data.breakpoints().count()
    in_retention = unix_millis("window_start") >= cutoff_ms
    assert_results_equal(
        resample(retained_df).filter(in_retention),
        resample(data.breakpoints()).filter(in_retention),
    )


def test_backfill_preserves_table_layout_and_is_idempotent(spark, tmp_path):
    paths = str(tmp_path / "breakpoints"), str(tmp_path / "windows")
    df = breakpoints(
        spark, [reading("A", 0.5, 2), reading("A", 2.5, 4), reading("B", 63.2, 1)]
    )
    write_table(to_camel_case_columns(df), paths[0], table_format="orc")
    existing_df = to_camel_case_columns(
        windows(spark, [("A", None, RECENT_US + 1, 1000, "old")])
    )
    reordered_df = existing_df.select(
        "windowStart", "id", "info", "value", "windowSize"
    )
    write_table(reordered_df, paths[1], "id", "orc")
    for _ in range(2):
        backfilled_df = migration.backfill_missing_windows(
            spark, *paths, table_format="orc"
        )
        assert backfilled_df.columns == [
            "windowStart",
            "info",
            "value",
            "windowSize",
            "id",
        ]
        assert [row[:3] for row in collect_sorted_rows(backfilled_df)] == [
            (RECENT_US + 1, "old", None),
            (RECENT_US + 2 * SECOND, "takeover", 3),
            (RECENT_US + 3 * SECOND, "takeover", 4),
        ]


def test_migration_replaces_targets_only_if_all_pass_validation(spark, tmp_path):
    for size in (1, 2):
        migration.migrate(
            {"a": spark.range(size), "b": spark.range(size)}, str(tmp_path), "orc"
        )
    nondeterministic_df = spark.range(1).select(current_timestamp().alias("now"))
    with pytest.raises(QualityError):
        migration.migrate(
            {"a": spark.range(3), "b": nondeterministic_df}, str(tmp_path), "orc"
        )
    assert [spark.read.orc(f"{tmp_path}/{name}").count() for name in "ab"] == [2, 2]
    assert not list(tmp_path.glob("*.staging-*"))


@pytest.mark.parametrize("table_format", ["csv", "no_such_format"])
def test_migration_rejects_unsupported_format_before_writing(
    data, tmp_path, table_format
):
    tables = {"breakpoints": data.breakpoints(), "state": data.saved_state()}
    with pytest.raises(ValueError, match=table_format):
        migration.migrate(tables, str(tmp_path), table_format)
    assert not list(tmp_path.iterdir())


def test_rebuild_overwrites_all_rows_and_is_idempotent(data, tmp_path):
    path = str(tmp_path / "windows")
    data.stored_windows().write.parquet(path)
    for _ in range(2):
        assert_results_equal(
            maintenance.rebuild(data.breakpoints(), path), resample(data.breakpoints())
        )


def test_late_arrival_merge_matches_batch_and_is_idempotent(data, tmp_path):
    path = str(tmp_path / "windows")
    grid = Grid.covering(data.points())
    arrivals_df = flag_late_arrivals(data.breakpoints())
    on_time_df = as_window_table(
        resample_points(arrivals_df.filter("NOT late"), grid), grid.size_ms
    )
    merged_df = write_table(
        maintenance.with_partition_columns(on_time_df, 4), path, maintenance.PARTITIONS
    )
    for _ in range(2):
        merged_df = maintenance.merge_late_arrivals(
            merged_df, path, arrivals_df, grid, id_buckets=4
        )
        assert_results_equal(
            merged_df.drop(*maintenance.PARTITIONS), resample(data.breakpoints())
        )


def test_one_late_point_rewrites_one_partition(spark, tmp_path):
    on_time = [
        reading(series_id, offset_s, 1)
        for series_id in "ABCDEFGH"
        for offset_s in (0, 50, 300)
    ]
    df = breakpoints(spark, [*on_time, reading("C", 20, 9, batch_no=1)])
    path = str(tmp_path / "windows")
    stale_df = maintenance.with_partition_columns(
        resample(df.filter("batch_no = 0")), 4
    )
    existing_df = write_table(stale_df, path, maintenance.PARTITIONS)
    old_files = set(existing_df.inputFiles())
    arrivals_df = flag_late_arrivals(df)
    merged_df = maintenance.merge_late_arrivals(
        existing_df, path, arrivals_df, Grid.covering(arrivals_df), id_buckets=4
    )
    assert len(old_files) > 4 and len(old_files - set(merged_df.inputFiles())) == 1
    assert_results_equal(merged_df.drop(*maintenance.PARTITIONS), resample(df))


def test_repair_records_reasons_and_is_idempotent(spark, data, tmp_path):
    path, first_path, second_path = (
        str(tmp_path / name) for name in ("windows", "first", "second")
    )
    repaired_df = maintenance.repair(data.stored_windows(), path, first_path).drop(
        "repair"
    )
    expected = repaired_df.toArrow()
    assert_results_equal(
        maintenance.repair(repaired_df, path, second_path).drop("repair"), expected
    )
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            spark.read.parquet(first_path).select("reason")
        )
    }
    assert reasons == {"no_value", "not_finite", "bad_size", "off_grid"}
    assert spark.read.parquet(second_path).isEmpty()


def test_export_is_sorted_across_files(spark, awkward_dir, any_limits):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        paths = sorted(series.sorted_series(spark, awkward_dir).inputFiles())
    keys = [
        (row["id"], row["seq_no"])
        for path in paths
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(paths) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (upkeep.split_at_boundary, {"settled=true", "settled=false"}),
        (upkeep.compact_breakpoints, {"date=2024-03-09", "date=2024-03-10"}),
        (
            resampling.resample_multi_resolution,
            {f"window_size={s}000" for s in (1, 10, 60)},
        ),
    ],
)
def test_output_has_expected_partition_dirs(spark, awkward_dir, query, expected):
    assert get_partition_dirs(query(spark, awkward_dir)) == expected


def test_chart_downsampling_preserves_spike_and_bounds_size(spark):
    row_id = col("id")
    chart_df = spark.range(300_000).select(
        explode(lit(["breakpoint", "step"])).alias("layer"),
        row_id.alias("seq_no"),
        timestamp_millis(row_id).alias("x"),
        when(row_id == 150_000, 9.0)
        .when(row_id > 5, 0.0)
        .otherwise(math.nan)
        .alias("y"),
    )
    html = drawing.render_chart(chart_df, "<A>")
    svg = ElementTree.fromstring(html[html.index("<svg") : html.index("</svg>") + 6])
    paths = {path.get("id"): path.get("d") for path in svg}
    assert (
        "M600 0h0" in paths["breakpoint"]
        and "L600 0L" in paths["step"]
        and not paths["window"]
    )
    assert "&lt;A&gt;" in html and len(html) < 100_000
    assert "nothing to draw" in drawing.render_chart(chart_df.limit(0), "A")
