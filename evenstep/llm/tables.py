"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import length, lit, pmod, struct, xxhash64
from pyspark.sql.functions import col

_MIN_GROUP_SHARE = 1 / 32


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, total_size: float, max_group_size: int) -> int:
    """Return the number of groups needed for ``total_size``, with at most ``max_group_size`` each.

    Small inputs use smaller groups so that they still spread across the shuffle partitions.
    """
    max_groups = math.ceil(total_size / (max_group_size * _MIN_GROUP_SHARE))
    return max(
        1,
        math.ceil(total_size / max_group_size),
        min(max_groups, shuffle_partitions(spark)),
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows uniformly from the whole DataFrame."""
    return df.sample(min(1.0, max_rows / max(1, df.count())), seed=0).limit(max_rows)


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add per-group aggregates to each row with a non-null ``key``, even for heavily skewed keys.

    Groups are salted by the ``salt_by`` column, so a single task only has to combine the per-salt
    partial aggregates.

    :param aggregations: maps each new column to ``F.min``, ``F.max`` or ``F.sum`` and its source column.
    """
    salt = pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("salt", salt).repartition(key, "salt")
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(
            agg_func(source).alias(name)
            for name, (agg_func, source) in aggregations.items()
        )
    )
    window = Window.partitionBy(key)
    final_aggs = {
        name: agg_func(name).over(window)
        for name, (agg_func, _) in aggregations.items()
    }
    return salted_df.join(
        partial_df.withColumns(final_aggs).hint("merge"), [key, "salt"]
    ).drop("salt")


def pack_columns() -> Column:
    """Pack all columns into a ``row`` struct with null text, to avoid column name collisions."""
    return struct("*").withField("text", lit(None).cast("string")).alias("row")


def unpack_columns(df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns packed by ``pack_columns``, using the given text."""
    return df.select(col("row").withField("text", text).alias("row")).select("row.*")


def refresh_char_count(documents: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", length("text").cast("bigint"))
