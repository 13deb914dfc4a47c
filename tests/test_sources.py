"""Tests for reading, replaying and committing tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from evenstep import Destination, QualityError, schemas
from evenstep.jobs.writer import start_writer
from evenstep.sources import files
from evenstep.sources.commits import AppendTable, VersionedTable, replace_table
from evenstep.sources.replay import Replay
from evenstep.sources.tables import read_tick_stream, open_table, stream_table
from evenstep.streaming.destination import await_termination, running, wait_until
from tests.support import assert_results_equal, collect_sorted_rows
from tests.tables import breakpoints, reading

NUMBERS_SCHEMA = "id bigint"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = files.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_work_tables_are_deleted_unless_retained_until_scope_exit(spark):
    def exists(df):
        return files.FileSystem(spark, "/").exists(df.inputFiles()[0])

    with files.work_scope(spark):
        with files.WorkTables(spark, "numbers") as work_tables:
            temp_df = work_tables.store(spark.range(1))
            retained_df = work_tables.keep(work_tables.store(spark.range(2)))
        assert exists(retained_df) and not exists(temp_df)
    assert not exists(retained_df)


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.work_folder(spark, "anything")


def test_only_dirs_created_by_current_run_can_be_deleted(spark, tmp_path):
    fs = files.FileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.make_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.discard(str(tmp_path))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    failing_df = spark.range(0, 9, 1, 1).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df, 1)
    assert table.read().isEmpty()
    assert table.append(spark.range(2), 1)
    assert not table.append(spark.range(5), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_versions_are_pruned_only_by_the_run_that_wrote_them(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), NUMBERS_SCHEMA).publish(spark.range(1), 1)
    table = VersionedTable(spark, str(tmp_path), NUMBERS_SCHEMA, retained=2)
    for version in (2, 9, 10):
        table.publish(spark.range(version), version)
    assert table.numbers() == [1, 9, 10]
    assert [table.read(before_version).count() for before_version in (None, 10, 1)] == [
        10,
        9,
        0,
    ]


def test_replace_table_validates_replacement_and_backs_up_original(spark, tmp_path):
    def fail_validation(df):
        raise QualityError("refused")

    path = str(tmp_path / "table")
    original_df = replace_table(spark.range(1), path)
    with pytest.raises(QualityError):
        replace_table(spark.range(7), path, fail_validation)
    assert collect_sorted_rows(replace_table(original_df.union(original_df), path)) == [
        (0,),
        (0,),
    ]
    (backup_path,) = tmp_path.glob("table.before-*")
    assert collect_sorted_rows(spark.read.parquet(str(backup_path))) == [(0,)]


def test_replace_table_rolls_back_on_failed_rename(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_rename = files.FileSystem.rename

    def failing_rename(self, source, target):
        if "staging" in source:
            raise OSError("refused")
        original_rename(self, source, target)

    replace_table(spark.range(1), path)
    monkeypatch.setattr(files.FileSystem, "rename", failing_rename)
    with pytest.raises(OSError, match="refused"):
        replace_table(spark.range(7), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(0,)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_open_table_normalizes_column_names_and_rejects_schema_mismatch(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    df = breakpoints(spark, [reading("A", 0, 1)])
    df.select("event_time", "data", "id").toDF("eventTime", "data", "ID").write.parquet(
        path
    )
    assert_results_equal(
        open_table(spark, path, schemas.BREAKPOINTS), df.drop("ingest_time", "batch_no")
    )
    for schema in (schemas.WINDOWS, "data double"):
        with pytest.raises(ValueError, match="has no column"):
            open_table(spark, path, schema)


def test_table_can_be_streamed_before_first_append(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    assert open_table(
        spark, str(tmp_path), NUMBERS_SCHEMA, scan=stream_table
    ).columns == ["id"]


def test_replay_emits_one_micro_batch_per_batch_no_regardless_of_file_count(
    spark, tmp_path
):
    batch_sizes = {-3: 1, 2: 500, 10: 3}
    batch_counts = []
    df = spark.createDataFrame(
        [(n,) for n in batch_sizes for _ in range(batch_sizes[n])], "batch_no bigint"
    )

    def record_counts(batch_df, batch_id):
        batch_counts.append(collect_sorted_rows(batch_df.groupBy("batch_no").count()))

    with Replay(df.repartition(6)) as replay:
        await_termination(
            Destination.beside(str(tmp_path / "t")).each_batch(
                replay.release().stream(), record_counts
            )
        )
    assert batch_counts == [[entry] for entry in batch_sizes.items()]


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json", "csv"])
def test_stream_round_trips_through_each_file_format(spark, tmp_path, table_format):
    readings = [
        reading('a, "b" ', 0.000_001, 0.1),
        reading("", -2e9, None),
        reading("c\nd", 5, 2),
    ]
    df = breakpoints(spark, readings)
    destination = Destination.beside(str(tmp_path / "table"), table_format=table_format)
    with Replay(df) as replay:
        await_termination(destination.append(replay.release().stream()))
    assert_results_equal(destination.read(spark, schemas.RECORDED_BREAKPOINTS), df)


def test_file_backlog_is_read_in_one_micro_batch(spark, tmp_path):
    source_path = str(tmp_path / "source")
    batch_counts = []
    spark.range(0, 6, 1, 6).write.parquet(source_path)
    stream_df = stream_table(spark, source_path, NUMBERS_SCHEMA)
    destination = Destination.beside(str(tmp_path / "table"))
    await_termination(
        destination.each_batch(
            stream_df, lambda batch_df, _: batch_counts.append(batch_df.count())
        )
    )
    assert batch_counts == [6]


def test_stream_rejects_mismatched_table_and_checkpoint(spark, tmp_path):
    destination = Destination.beside(str(tmp_path / "table"))
    with Replay(breakpoints(spark, [reading("A", 0, 1)])) as replay:
        await_termination(destination.append(replay.release().stream()))
        with pytest.raises(ValueError, match="no checkpoint"):
            Destination(destination.table, str(tmp_path / "new")).append(
                replay.stream()
            )
        replace_table(spark.range(1), destination.table)
        with pytest.raises(ValueError, match="replaced"):
            destination.append(replay.stream())


def test_live_writer_consumes_tick_stream_until_stopped(spark, tmp_path):
    destination = Destination.beside(str(tmp_path / "table"), live=True)

    def get_series_ids():
        return collect_sorted_rows(
            destination.read(spark, schemas.BREAKPOINTS).select("id").distinct()
        )

    with running(start_writer(read_tick_stream(spark), destination)) as query:
        wait_until(lambda: get_series_ids() == [("A",), ("B",)], query)
    assert not query.isActive
