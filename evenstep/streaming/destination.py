"""Sink, checkpoint and trigger configuration for streaming queries."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenstep.session import configured, is_local, parallelism
from evenstep.settings import PARTITION_SHARDS, TRIGGER_INTERVAL
from evenstep.sources.files import FileSystem, work_folder
from evenstep.sources.tables import FILE_FORMATS, read_table, stream_table

BatchHandler = Callable[[DataFrame, int], None]

_POLL_INTERVAL_SECONDS = 0.1
SINK_METADATA_DIR = "_spark_metadata"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}

# Each row of a stateful stream is a serialized table. With Spark's default limits, a Python worker
# would receive its task's entire input in a single Arrow batch.
_ARROW_BATCH_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * 2**20}

# On a local disk, the default manager spawns shell commands for every checkpoint file,
# and Hadoop already writes a checksum for each file.
_LOCAL_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Destination:
    """A sink table and the checkpoint of the single stream that writes to it.

    A ``live`` stream polls for input until it is stopped. Otherwise, the stream processes the
    available input and terminates; restarting it resumes from the checkpoint.
    """

    table: str
    checkpoint: str
    live: bool = False
    table_format: str = "parquet"

    @classmethod
    def beside(
        cls, table: str, live: bool = False, table_format: str = "parquet"
    ) -> Destination:
        """Create a destination with its checkpoint next to the table, so they stay together."""
        return cls(table, f"{table.rstrip('/')}.checkpoint", live, table_format)

    @classmethod
    def fresh(
        cls, spark: SparkSession, purpose: str, live: bool = False
    ) -> Destination:
        """Create a destination with a new table and checkpoint in the shared work directory."""
        return cls.beside(f"{work_folder(spark, purpose)}/table", live)

    def append(
        self, stream: DataFrame, most_tasks: int | None = None
    ) -> StreamingQuery:
        """Start appending a stream to the table with exactly-once semantics.

        :param most_tasks: maximum state partitions for a new stream; each adds per-batch overhead.
        """
        if self.table_format in FILE_FORMATS:
            self._require_no_loss(
                stream.sparkSession, f"{self.table}/{SINK_METADATA_DIR}"
            )
        options = FILE_FORMATS.get(self.table_format, {})
        writer = stream.writeStream.format(self.table_format).options(
            path=self.table, **options
        )
        return self._start(stream.sparkSession, writer, most_tasks)

    def each_batch(
        self, stream: DataFrame, handler: BatchHandler, most_tasks: int | None = None
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query.

        ``handler`` must be idempotent, because the last micro-batch may be replayed.
        """
        self._require_no_loss(stream.sparkSession, self.table)
        writer = stream.writeStream.foreachBatch(handler)
        return self._start(stream.sparkSession, writer, most_tasks)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the rows committed to the table so far."""
        return read_table(spark, self.table, schema, self.table_format)

    def follow(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the table's committed appends as a stream."""
        return stream_table(spark, self.table, schema, self.table_format)

    def _require_no_loss(self, spark: SparkSession, commit_log: str) -> None:
        """Raise ``ValueError`` if the table and checkpoint are inconsistent.

        A table commits each batch ID only once. A stream that lost its checkpoint restarts from
        batch zero, so its first batches would be silently skipped.
        """
        table_fs = FileSystem(spark, self.table)
        checkpoint_fs = FileSystem(spark, self.checkpoint)
        if table_fs.names(self.table) and not checkpoint_fs.names(
            f"{self.checkpoint}/offsets"
        ):
            raise ValueError(
                f"{self.table} has rows but no checkpoint; write to a new table"
            )
        if checkpoint_fs.names(f"{self.checkpoint}/commits") and not table_fs.exists(
            commit_log
        ):
            raise ValueError(
                f"{self.table} was replaced since its stream ran; write to a new one"
            )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, most_tasks: int | None
    ) -> StreamingQuery:
        num_partitions = (
            _get_state_partition_count(spark, most_tasks)
            if most_tasks
            else parallelism(spark)
        )
        options = {
            **_STATE_STORE_OPTIONS,
            "spark.sql.shuffle.partitions": num_partitions,
        }
        if most_tasks:
            options |= _ARROW_BATCH_OPTIONS
        if is_local(spark) and FileSystem(spark, self.checkpoint).is_local:
            options |= _LOCAL_CHECKPOINT_OPTIONS
        trigger = (
            {"processingTime": TRIGGER_INTERVAL}
            if self.live
            else {"availableNow": True}
        )
        # A query copies the session config at startup, so it is safe to restore it afterwards.
        with configured(spark, options):
            return writer.trigger(**trigger).start(
                outputMode="append", checkpointLocation=self.checkpoint
            )


def _get_state_partition_count(spark: SparkSession, num_shards: int) -> int:
    """Return the smallest multiple of the core count that fits the shards.

    The result is capped by the shard count and session parallelism. In every batch, each partition
    opens and commits a state store, and each task reports a metric for all partitions, so the data
    sent to the driver grows quadratically with the partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(num_shards / (cores * PARTITION_SHARDS.get(spark)))
    return min(num_shards, task_waves * cores, parallelism(spark))


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop a query when the ``with`` block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and raise its exception if it fails."""
    with running(query):
        query.awaitTermination()


def wait_until(condition: Callable[[], bool], *queries: StreamingQuery) -> None:
    """Poll until ``condition`` is true, and raise if any of the queries fails or is stopped."""
    while not condition():
        for query in queries:
            if not query.isActive:
                raise query.exception() or RuntimeError(
                    "a stream was stopped from outside"
                )
        time.sleep(_POLL_INTERVAL_SECONDS)


def wait_for_idle_batch(query: StreamingQuery, num_batches: int, idle_ms: int) -> None:
    """Wait until a query with processing-time timers runs a batch ``idle_ms`` after its input ends.

    Such a query runs batches indefinitely, so Spark cannot tell when it has caught up.
    """
    if not num_batches:
        return

    def get_last_batch_time() -> datetime:
        return datetime.fromisoformat(query.lastProgress.timestamp)

    wait_until(
        lambda: query.lastProgress and query.lastProgress.batchId >= num_batches, query
    )
    deadline = get_last_batch_time() + timedelta(milliseconds=idle_ms)
    wait_until(lambda: get_last_batch_time() > deadline, query)
