"""Route streaming rows: valid points to a clean table, late or non-finite ones to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    isnull,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.functions import col

from evenstep import schemas
from evenstep.functions.values import is_finite
from evenstep.session import run_concurrently
from evenstep.settings import WATERMARK_DELAY_MS
from evenstep.sources.commits import AppendTable

ROUTE_COUNTS_SCHEMA = (
    "batch_no bigint, route string, row_count bigint, "
    "first_time timestamp, last_time timestamp, watermark timestamp"
)

_ROUTED_SCHEMA = f"{schemas.BREAKPOINTS}, batch_no bigint"
_REJECTED_SCHEMA = f"{_ROUTED_SCHEMA}, route string"


class Router:
    """A micro-batch handler that appends to the ``clean``, ``quarantine`` and ``counts`` tables.

    The watermark is derived from the previous batch's counts, so rows are classified without a
    shuffle and a replayed batch is routed exactly as it was the first time.
    If the input has no ``batch_no`` column, it defaults to the micro-batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delay_ms: int = WATERMARK_DELAY_MS,
        table_format: str = "parquet",
    ) -> None:
        self.clean = AppendTable(spark, f"{path}/clean", _ROUTED_SCHEMA, table_format)
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", _REJECTED_SCHEMA, table_format
        )
        self.counts = AppendTable(
            spark, f"{path}/counts", ROUTE_COUNTS_SCHEMA, table_format
        )
        self._delay_ms = delay_ms

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if "batch_no" not in batch_df.columns:
            batch_df = batch_df.withColumn("batch_no", lit(batch_id).cast("bigint"))
        watermark = timestamp_millis(lit(self._watermark_ms(batch_id)).cast("bigint"))
        route = (
            when(isnull("data"), "no_observation")
            .when(~is_finite("data"), "not_finite")
            .when(col("event_time") <= watermark, "late")
            .otherwise("on_time")
        )
        routed_df = batch_df.withColumn("route", route)
        rejected_df = routed_df.filter(col("route").isin("late", "not_finite"))
        counts_df = routed_df.groupBy("batch_no", "route").agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            watermark.alias("watermark"),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.clean.append(batch_df.filter(route == "on_time"), batch_id),
            lambda: self.quarantine.append(rejected_df, batch_id),
            lambda: self.counts.append(counts_df, batch_id),
        )

    def _watermark_ms(self, batch_id: int) -> int | None:
        """Return the watermark after the latest non-empty batch before ``batch_id``, if any."""
        max_time = F.max(when(col("route") == "on_time", col("last_time")))
        next_watermark = greatest(
            unix_millis(F.max("watermark")), unix_millis(max_time) - self._delay_ms
        )
        for previous_id in reversed(range(batch_id)):
            n_routes, watermark_ms = (
                self.counts.read([previous_id]).agg(count("*"), next_watermark).first()
            )
            if n_routes:
                return watermark_ms
        return None
