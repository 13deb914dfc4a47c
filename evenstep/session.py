"""Spark session utilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from evenstep.settings import PARTITION_ROWS


def build_session(app_name: str = "evenstep") -> SparkSession:
    """Return a session for the CLI; master and resources come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(cores, int(initial or spark.conf.get("spark.sql.shuffle.partitions")))


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count targeting ``PARTITION_ROWS`` rows each, at least one per core."""
    required_partitions = math.ceil(row_count / PARTITION_ROWS.get(spark))
    return max(spark.sparkContext.defaultParallelism, required_partitions)


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Override session options within a ``with`` block and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scoped_partition_sizing(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Ensure enough scan and shuffle partitions for ``row_count`` rows within a ``with`` block.

    Spark sizes partitions by compressed bytes, which underestimates highly compressible data.
    """
    partitions = get_partition_count(spark, row_count)
    keys = (
        "spark.sql.files.minPartitionNum",
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum",
    )
    overrides = {
        key: max(partitions, int(spark.conf.get(key, None) or 1)) for key in keys
    }
    return configured(spark, overrides)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, raising any error after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
