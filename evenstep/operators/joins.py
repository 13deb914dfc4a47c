"""Skew-aware joins that keep tasks balanced when a table has hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StringType

from evenstep.session import parallelism
from evenstep.settings import BROADCAST_BYTES, PARTITION_ROWS, SLICE_ROWS, TASK_ROWS
from evenstep.sources.files import materialize

FIELD_BYTES = 8

_SHARES_PER_TASK = 4
_MAX_SKETCHED_KEYS = 2_048
_SAMPLED_ROWS_PER_SHARE = 250


class SkewStats(NamedTuple):
    """The split count per ``hot`` key, sample aggregates (``figures``) and estimated row count."""

    hot: dict
    figures: Row
    row_count: int


def share_count(rows: DataFrame) -> int:
    """Return the minimum number of equal-sized splits (shares) used to process a table."""
    return min(_MAX_SKETCHED_KEYS, _SHARES_PER_TASK * parallelism(rows.sparkSession))


def measure_skew(
    rows: DataFrame,
    key: Column,
    extra_aggs: Callable[[int], list[Column]] = lambda splits: [],
) -> SkewStats:
    """Detect hot keys: values of ``key`` with more rows than fit in one split.

    A split is an equal share of the table, capped by ``PARTITION_ROWS`` and ``TASK_ROWS`` so it
    stays small enough at any table size. All statistics are estimated from a sample and only guide
    partitioning: estimation errors affect load balance, but never results.

    :param extra_aggs: builds additional aggregates over the sample, given the number of splits.
    """
    spark = rows.sparkSession
    splits = share_count(rows)
    max_rows = min(PARTITION_ROWS.get(spark), TASK_ROWS.get(spark))
    min_rows = min(SLICE_ROWS.get(spark), max_rows)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARE / min_rows)
    sample = rows.sample(fraction, seed=0).coalesce(parallelism(spark))
    sample_count = count("*").alias("sampled")
    top_k = call_function("approx_top_k", key, lit(splits), lit(16 * splits)).alias(
        "top"
    )
    stats = sample.agg(sample_count, top_k, *extra_aggs(splits)).first()
    split_size, key_counts = (
        max(stats.sampled / splits, min_rows * fraction),
        stats.top or (),
    )
    if split_size > max_rows * fraction:
        split_size = max_rows * fraction
        key_counts = (
            sample.groupBy(key).count().filter(col("count") > split_size).collect()
        )
        stats = sample.agg(
            sample_count, *extra_aggs(math.ceil(stats.sampled / split_size))
        ).first()
    hot_keys = sorted(
        (value, n) for value, n in key_counts if n > split_size and value is not None
    )
    splits_by_key = {value: math.ceil(n / split_size) for value, n in hot_keys}
    return SkewStats(splits_by_key, stats, round(stats.sampled / fraction))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join with a lookup table that has primitive columns and few rows per key.

    The lookup is materialized once and its size estimated. A small lookup is broadcast to avoid
    shuffling ``rows``; a larger one uses a salted shuffle join.
    """
    return join_stored(rows, materialize(lookup, "lookup"), keys, how)


def join_stored(
    rows: DataFrame, stored: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup``, with a lookup table that is already materialized."""
    if _estimate_size_bytes(stored) <= BROADCAST_BYTES.get(rows.sparkSession):
        return rows.join(broadcast(stored), keys, how)
    return join_salted(rows, stored, keys, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner or left shuffle join, salting the hot keys of ``rows`` to spread them across tasks."""
    if rows.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(
            f"the keys {keys} need the same types on both sides, to hash alike"
        )
    hot_keys = measure_skew(rows.select(*keys), xxhash64(*keys)).hot
    if not hot_keys:
        return rows.join(lookup.hint("merge"), keys, how)
    # Salt counts are powers of two, so finding a key's count takes only a few set lookups.
    num_salts = lit(1)
    for bits in {splits.bit_length() for splits in hot_keys.values()}:
        key_hashes = [
            value for value, splits in hot_keys.items() if splits.bit_length() == bits
        ]
        num_salts = when(xxhash64(*keys).isin(key_hashes), 2**bits).otherwise(num_salts)
    # Salting by partition ID spreads even exact duplicates and, unlike a random salt, is retry-safe.
    salted = rows.withColumn("salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Update the rows that match on ``keys`` and insert the rest.

    Columns missing from ``changes`` keep their existing values and are null on inserted rows.
    """
    update_cols = [c for c in changes.columns if c not in keys]
    source = changes.select(*keys, struct(*update_cols).alias("change"))
    change = col("change")
    merged = {
        c: when(change.isNull(), col(c)).otherwise(change[c]) for c in update_cols
    }
    return target.join(source, keys, "full").withColumns(merged).select(*target.columns)


def _estimate_size_bytes(df: DataFrame) -> int:
    var_width_cols = [
        f.name for f in df.schema if isinstance(f.dataType, StringType | BinaryType)
    ]
    fixed_bytes = lit(FIELD_BYTES * (1 + len(df.columns)))
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in var_width_cols), fixed_bytes
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
