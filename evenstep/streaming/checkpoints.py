"""Inspect the checkpointed state of a resampling stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    max_by,
    size,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.functions import col

from evenstep.sources.files import FileSystem
from evenstep.streaming.cells import unpack
from evenstep.streaming.parcels import BUFFER_STATE_NAME
from evenstep.streaming.policy import MIN_TIMESTAMP_MS
from evenstep.streaming.shards import STATE_NAME

_STATE_FIELDS = {
    "id": "string",
    "next_start_ms": "bigint",
    "latest_us": "bigint",
    "latest_value": "double",
    "point_count": "bigint",
}


def read_checkpoint_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the state of each series as of the last committed batch.

    Each row contains the next window to emit (null until there is a watermark), the point to carry
    forward into it, and the number of windows and points that are still open.
    """
    buckets = _read_state_buckets(spark, checkpoint)
    boundary_ms = col("next_start_ms")
    latest_time = timestamp_micros("latest_us")
    is_open = unix_millis(latest_time) >= boundary_ms
    consumed_time = when(~is_open, latest_time)
    return buckets.groupBy("id").agg(
        F.max(
            when(boundary_ms > MIN_TIMESTAMP_MS, timestamp_millis(boundary_ms))
        ).alias("next_start"),
        F.max(consumed_time).alias("carry_time"),
        max_by("latest_value", consumed_time).alias("carry_value"),
        count_if(is_open).alias("open_windows"),
        F.sum(when(is_open, col("point_count")).otherwise(0)).alias("open_points"),
    )


def _read_state_buckets(spark: SparkSession, checkpoint: str) -> DataFrame:
    schema = ", ".join(map(" ".join, _STATE_FIELDS.items()))
    fs = FileSystem(spark, checkpoint)
    if fs.exists(checkpoint) and not fs.names(f"{checkpoint}/commits"):
        return spark.createDataFrame([], schema)
    shard_state, buffer_state = (
        spark.read.load(checkpoint, "statestore", stateVarName=name)
        for name in (STATE_NAME, BUFFER_STATE_NAME)
    )
    buckets = shard_state.select("value.tables").filter(size("tables") > 0)
    pending = buffer_state.select("user_map_value.rows").mapInArrow(
        _unpack_pending_cells, schema
    )
    return buckets.mapInArrow(_unpack_buckets_with_boundaries, schema).union(pending)


def _unpack_buckets_with_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["tables"]:
            buckets, series = map(unpack, shard.as_py())
            yield from series.join(buckets, "id", use_threads=False).select(
                [*_STATE_FIELDS]
            ).to_batches()


def _unpack_pending_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["rows"]:
            cells = unpack(block.as_py())
            state_rows = cells.append_column(
                "next_start_ms", pa.repeat(MIN_TIMESTAMP_MS, len(cells))
            )
            yield from state_rows.select([*_STATE_FIELDS]).to_batches()
