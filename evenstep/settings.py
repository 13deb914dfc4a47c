"""Job defaults, and size limits that can be tuned through the Spark configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Timing defaults for the writer and the processor.
WINDOW_MS = SECOND_MS
WATERMARK_DELAY_MS = MINUTE_MS
SILENCE_MS = 10 * SECOND_MS
TRIGGER_INTERVAL = "200 milliseconds"
TICKS_PER_SECOND = 3

# The writer's signal: two sawtooth waves with an outage at the start of every cycle.
WRITER_SERIES = ("A", "B")
SAW_TOOTH_HEIGHT = 240
CYCLE_MS = 240 * SECOND_MS
OUTAGE_MS = 35 * SECOND_MS


@dataclass(frozen=True)
class Limit:
    """A configurable size limit that affects how work is partitioned, but never the results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum windows per series to fill in a single group.
BLOCK_WINDOWS = Limit("spark.evenstep.blockWindows", 4_096)

# Minimum rows in a series for slicing to be worth the overhead.
SLICE_ROWS = Limit("spark.evenstep.sliceRows", 25_000)

# Target maximum rows per task from a single series, regardless of table size.
TASK_ROWS = Limit("spark.evenstep.taskRows", 20_000_000)

# Target rows per sort or aggregation task; larger tables get more tasks, not larger ones.
PARTITION_ROWS = Limit("spark.evenstep.partitionRows", 500_000)

# Broadcast threshold in uncompressed bytes; larger tables use a shuffle join.
BROADCAST_BYTES = Limit("spark.evenstep.broadcastBytes", 32 * 2**20)

# Number of series per streaming state entry.
SHARD_SERIES = Limit("spark.evenstep.shardSeries", 250)

# Number of state entries per partition, once a stream has one partition per core.
PARTITION_SHARDS = Limit("spark.evenstep.partitionShards", 100)

# Target maximum rows per series and micro-batch that one task checks for late data.
SHARD_ROWS = Limit("spark.evenstep.shardRows", 500_000)

# Maximum cells of a micro-batch that a shard processes at once; the rest are buffered in time blocks.
SHARD_CELLS = Limit("spark.evenstep.shardCells", 250_000)

# Maximum pending appends to an upserted table before they are compacted into its snapshot.
MAX_UNMERGED_CHANGES = Limit("spark.evenstep.unmergedChanges", 100)
