"""Tests that streaming tasks, Python workers and the driver use bounded resources."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, repeat, spark_partition_id
from pyspark.sql.streaming import StatefulProcessor

from evenstep.operators.points import to_points
from evenstep.plans import streams, streams_sql
from evenstep.session import configured
from evenstep.settings import PARTITION_ROWS, SHARD_ROWS, SHARD_SERIES
from evenstep.sources.replay import Replay
from evenstep.streaming import cells
from evenstep.streaming.changes import assign_lanes
from evenstep.streaming.destination import Destination, await_termination
from evenstep.streaming.layout import ShardLayout, Outlook
from evenstep.streaming.parcels import unpack_rows, combine_and_pack
from tests.support import assert_results_equal, run_sql
from tests.tables import breakpoints, reading, write_folder

MANY_SHARDS = {SHARD_SERIES.key: 2, SHARD_ROWS.key: 100}


def make_skewed_batches():
    """Build readings for 40 low-volume series and one hot series, in two 100-second batches."""
    sparse_rows = [(f"s{n}", ts, ts % 3) for n in range(40) for ts in range(0, 200, 20)]
    hot_rows = [("hot", n / 4, n // 3 % 5) for n in range(800)]
    return [
        reading(series_id, ts, value, batch_no=int(ts // 100))
        for series_id, ts, value in sparse_rows + hot_rows
    ]


def numbers(spark, base_dir, num_rows):
    """Return a streaming DataFrame of `num_rows` ids that arrive in a single micro-batch."""
    spark.range(num_rows).write.parquet(str(base_dir / "source"))
    return spark.readStream.schema("id bigint").parquet(str(base_dir / "source"))


@pytest.mark.parametrize(("shards_per_core", "waves"), [(5, 1), (150, 2)])
def test_state_partition_count_scales_with_cores_and_shards(
    spark, tmp_path, monkeypatch, shards_per_core, waves
):
    num_cores = spark.sparkContext.defaultParallelism
    stream_df = numbers(spark, tmp_path, 10)
    destination = Destination.beside(str(tmp_path / "table"))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with configured(spark, {"spark.sql.shuffle.partitions": 5 * num_cores}):
        await_termination(
            query := destination.append(
                stream_df.distinct(), shards_per_core * num_cores
            )
        )
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions == waves * num_cores
    )
    assert destination.read(spark, "id bigint").count() == 10


def test_wide_rows_are_combined_in_bounded_chunks(spark):
    def measure_chunk(chunk):
        return (
            chunk[:1]
            .append_column("size", [[chunk.nbytes]])
            .append_column("n", [[len(chunk)]])
        )

    wide_col = repeat(lit("x"), 300).alias("id")
    input_df = spark.range(0, 150_000, 1, 1).select(
        lit(0).cast("bigint").alias("shard"), wide_col
    )
    chunk_stats = unpack_rows(
        row.parcel
        for row in combine_and_pack(input_df, ["shard"], measure_chunk).collect()
    )
    assert max(chunk_stats["size"].to_pylist()) < 16 * 2**20
    assert sum(chunk_stats["n"].to_pylist()) == 150_000


def test_stateful_processor_receives_bounded_chunks(spark, tmp_path):
    class ChunkSizeProcessor(StatefulProcessor):
        def init(self, handle):
            pass

        def handleInputRows(self, key, rows, timerValues):
            return (
                pd.DataFrame({"size": [sum(map(len, chunk["parcel"]))]})
                for chunk in rows
            )

    payload_col = repeat(lit("x"), 100_000).cast("binary").alias("parcel")
    sharded_df = numbers(spark, tmp_path, 200).select(
        pmod("id", 2).alias("shard"), payload_col
    )
    chunk_sizes_df = sharded_df.groupBy("shard").transformWithStateInPandas(
        ChunkSizeProcessor(), "size bigint", "Append", "None"
    )
    destination = Destination.beside(str(tmp_path / "table"))
    await_termination(destination.append(chunk_sizes_df, most_tasks=1))
    chunk_sizes = [row.size for row in destination.read(spark, "size bigint").collect()]
    assert max(chunk_sizes) < 4 * 2**20 and sum(chunk_sizes) == 200 * 100_000


def test_replay_write_parallelism_scales_with_table_size(spark, tmp_path):
    source_path = str(tmp_path / "source")
    destination = Destination.beside(str(tmp_path / "table"))
    spark.range(0, 64_000, 1, 64).withColumn("batch_no", pmod("id", 2)).write.parquet(
        source_path
    )
    input_df = spark.read.parquet(source_path).withColumn("task", spark_partition_id())
    with configured(spark, {PARTITION_ROWS.key: 1_000}), Replay(input_df) as replay:
        await_termination(destination.append(replay.release().stream()))
    rows_per_task_df = destination.read(spark, "task int").groupBy("task").count()
    max_rows, total_rows = rows_per_task_df.agg(F.max("count"), F.sum("count")).first()
    assert max_rows <= 2 * 1_000 and total_rows == 64_000


def test_each_lane_maps_to_one_shard_and_only_hot_series_are_salted(spark):
    input_df = breakpoints(spark, make_skewed_batches())
    with configured(spark, MANY_SHARDS):
        layout = ShardLayout.choose(
            spark, Outlook.of(input_df, 600), cell_ms=1, delay_ms=0, drops_late=True
        )
    assigned_pdf = assign_lanes(to_points(input_df, layout.shard()), layout).toPandas()
    lanes_per_series = assigned_pdf.groupby("id")["lane"].nunique()
    assert assigned_pdf.groupby("lane")["shard"].nunique().max() == 1
    assert (
        lanes_per_series["hot"] == layout.salts > 1
        and lanes_per_series.drop("hot").max() == 1
    )


def test_detects_changes_across_lanes_of_hot_series(spark, tmp_path):
    data_dir = write_folder(tmp_path, breakpoints=make_skewed_batches())
    with configured(spark, MANY_SHARDS):
        changes_df = streams.stream_change_filter(spark, data_dir)
    assert_results_equal(
        changes_df, run_sql(streams_sql.STREAM_CHANGE_FILTER, data_dir)
    )


def test_combining_in_small_chunks_does_not_inflate_parcel_count(spark):
    def add_chunk_size(chunk):
        return chunk.append_column("size", pa.repeat(chunk.nbytes, len(chunk)))

    name_col = repeat(lit("x"), 80).alias("name")
    input_df = spark.range(0, 100_000, 1, 1).select(
        pmod("id", 200).alias("shard"), "id", name_col
    )
    packed_rows = combine_and_pack(input_df, ["shard"], add_chunk_size).collect()
    unpacked = unpack_rows(row.parcel for row in packed_rows)
    assert max(unpacked["size"].to_pylist()) < 3 * 2**20 and len(packed_rows) < 220
    assert sorted(unpacked["id"].to_pylist()) == list(range(100_000))


def test_hot_series_cells_are_merged_in_bounded_chunks(monkeypatch):
    times_us = np.arange(400_000) * 5
    merge_sizes = []
    original_merge_cells = cells.merge_cells
    points = pa.table(
        {"id": ["hot"] * len(times_us), "time_us": times_us, "value": times_us % 7.0}
    )
    point_cells = cells.to_cells(points)
    payloads = [
        cells.serialize_table(point_cells.slice(offset, 10_000))
        for offset in range(0, len(point_cells), 10_000)
    ]

    def merge_cells_spy(parts, cell_ms):
        merge_sizes.append(sum(part.nbytes for part in parts))
        return original_merge_cells(parts, cell_ms)

    monkeypatch.setattr(cells, "merge_cells", merge_cells_spy)
    on_time_cells = cells.merge_on_time_cells(
        reversed(payloads), 1_000, late_until_ms=300
    )
    assert max(merge_sizes) < 3 * 2**20
    assert on_time_cells == original_merge_cells(
        [point_cells.filter(times_us > 300_000)], 1_000
    )


def test_replay_writes_unsplittable_scan_incrementally(spark, tmp_path, monkeypatch):
    def add_output_file_count(batches):
        for batch in batches:
            file_count = len(list(tmp_path.rglob("part-*")))
            yield batch.append_column("files", pa.repeat(file_count, batch.num_rows))

    # Use far more data than can be buffered between the Python worker and its Spark task.
    wide_col = repeat(lit("x"), 1_200).alias("id")
    input_df = spark.range(0, 120_000, 1, 1).select(
        pmod("id", 3).alias("batch_no"), wide_col
    )
    instrumented_df = input_df.mapInArrow(
        add_output_file_count, "batch_no bigint, id string, files bigint"
    )
    destination = Destination.beside(str(tmp_path / "table"))
    monkeypatch.setattr(
        "evenstep.sources.replay.work_folder", lambda *_: str(tmp_path / "replay")
    )
    with Replay(instrumented_df) as replay:
        await_termination(destination.append(replay.release().stream()))
    output_df = destination.read(spark, "files bigint")
    assert output_df.agg(F.max("files"), count("*")).first() == (3, 120_000)
