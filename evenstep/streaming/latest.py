"""Maintain a table of the latest value per series from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, timestamp_micros

from evenstep.operators.buckets import aggregate_buckets
from evenstep.operators.points import to_points
from evenstep.settings import MINUTE_MS
from evenstep.sources.commits import MergeOnReadTable

LATEST_VALUES_SCHEMA = (
    "id string, latest_time timestamp, latest_value double, point_count bigint"
)

# Each batch is pre-aggregated into buckets of this length using a hash aggregate.
_BUCKET_MS = 8 * MINUTE_MS


class LatestValues:
    """A micro-batch handler that upserts into ``table``; older points never overwrite newer ones.

    Each batch writes one row per series it contains. Replayed batches write nothing.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = "parquet"
    ) -> None:
        self.table = MergeOnReadTable(
            spark, path, LATEST_VALUES_SCHEMA, _aggregate_by_series, table_format
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = aggregate_buckets(to_points(batch_df), _BUCKET_MS)
        self.table.add(
            buckets.withColumn("latest_time", timestamp_micros("latest_us")), batch_id
        )


def _aggregate_by_series(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("latest_time", "latest_value")).alias("latest")
    merged = rows.groupBy("id").agg(latest, F.sum("point_count").alias("point_count"))
    return merged.select("id", "latest.*", "point_count")
