"""Repeat rows any number of times while avoiding task skew and oversized arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, least, lit, sequence, when
from pyspark.sql.functions import col

from evenstep.session import parallelism
from evenstep.settings import BLOCK_WINDOWS


def repeat_rows(
    df: DataFrame, count: Column, index_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count`` times, with a zero-based index in ``index_col``.

    Rows whose count is null or less than one are dropped. Counts are split into chunks of bounded
    size, which are repartitioned before being exploded.
    """
    spark = df.sparkSession
    last_index = count.cast("bigint") - 1
    chunk_size = BLOCK_WINDOWS.get(spark)
    start = col("piece_first")
    chunk_starts = when(last_index >= 0, sequence(lit(0), last_index, lit(chunk_size)))
    # Set the partition count explicitly: AQE would size partitions by chunks, not exploded rows.
    return (
        df.withColumn("piece_first", explode(chunk_starts))
        .repartition(parallelism(spark), *spread_by, start)
        .withColumn(
            index_col,
            explode(sequence(start, least(start + (chunk_size - 1), last_index))),
        )
        .drop("piece_first")
    )
