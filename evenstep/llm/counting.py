"""Count hashed keys across a corpus and join the counts back to the documents containing them.

A corpus has about as many keys (words, shingles, anchors) as words, too many to shuffle one row
per key. Tasks therefore pre-aggregate the keys in a block of documents and emit one row of arrays
per hash bucket, so even a hot key is shuffled only once per block. When there are too many blocks
for one task, intermediate aggregation groups (*relays*) each merge a bounded number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from evenstep.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    run_offsets,
    to_list_array,
)
from evenstep.llm.tables import group_count, pack_columns
from evenstep.llm.words import TextBuffer, chunks
from evenstep.operators.joins import join_stored
from evenstep.session import configured
from evenstep.settings import Limit
from evenstep.sources.files import materialize

# Bytes of text in one block of documents.
BLOCK_BYTES = Limit("spark.evenstep.llm.blockBytes", 2 * 2**20)

# Number of keys that one task aggregates at a time.
BUCKET_KEYS = Limit("spark.evenstep.llm.bucketKeys", 1_000_000)

# Maximum number of blocks whose rows are merged in one task; the default covers 400 GB of text.
RELAY_BLOCKS = Limit("spark.evenstep.llm.relayBlocks", 200_000)

# Typical bytes per word, including the space; only used to size units of work.
WORD_BYTES = 6

# Duplicate rows hash to the same block, so ids with more rows than this are treated as skewed.
_MAX_ROWS_PER_ID = 16

# Number of blocks whose counts or scores share a partition, and therefore an output file.
_GATHERED_BLOCKS = 32

_ROW_BYTES = 32
_RESPONSE_SCHEMA = "block bigint, bucket bigint, counts array<bigint>"


class KeyedTexts(Protocol):
    """Parsed texts with a uniformly distributed, unsigned 64-bit key per feature occurrence."""

    keys: np.ndarray


type Parse[T: KeyedTexts] = Callable[[TextBuffer], T]
type Finish[T: KeyedTexts] = Callable[[pa.Table, T, np.ndarray], pa.Table]


class Corpus:
    """The ``doc_id`` and ``text`` of a table, hash-partitioned into blocks of bounded size.

    Callbacks receive each block as an Arrow table of ``block``, ``doc_id`` and ``text``. Its rows
    and their order are deterministic across passes and task retries.
    """

    def __init__(self, documents: DataFrame) -> None:
        self._spark = documents.sparkSession
        self._documents = documents
        row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
        self._bytes = documents.agg(F.sum(row_bytes)).first()[0] or 0
        self._blocks = group_count(
            self._spark, self._bytes, BLOCK_BYTES.get(self._spark)
        )
        self._relays = math.ceil(self._blocks / RELAY_BLOCKS.get(self._spark))

    def small_batches(self) -> AbstractContextManager[None]:
        """Return a context manager that caps Python workers' Arrow batches at the block size.

        Default batches hold thousands of full texts, and the JVM and Python each keep several copies.
        """
        block_bytes = BLOCK_BYTES.get(self._spark)
        return configured(
            self._spark, {"spark.sql.execution.arrow.maxBytesPerBatch": block_bytes}
        )

    def gathered(self, stats: DataFrame) -> DataFrame:
        """Repartition statistics that are much smaller than the texts, scaling with corpus size.

        Otherwise each shuffle partition would write a small file. On a mounted disk, an executor
        starts several processes for every file.
        """
        text_bytes_per_partition = _GATHERED_BLOCKS * BLOCK_BYTES.get(self._spark)
        return stats.repartition(
            max(1, math.ceil(self._bytes / text_bytes_per_partition))
        )

    def count(self, extract_keys: Callable[[TextBuffer], np.ndarray]) -> DataFrame:
        """Count the occurrences of each key, returning ``(key, count)``."""
        counts = self.count_by_bucket(
            self._documents.select(col("text").cast("string")),
            extract_keys,
            lambda keys, totals: pa.table({"key": keys, "count": totals}),
            "key bigint, count bigint",
        )
        if self._relays == 1:
            return counts
        return counts.groupBy("key").agg(F.sum("count").alias("count"))

    def count_by_bucket(
        self,
        df: DataFrame,
        extract_keys: Callable[[TextBuffer], np.ndarray],
        finalize: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``finalize`` with the sorted keys of each bucket and their counts, once per relay.

        :param df: the ``text`` column of this corpus, either raw or binary-encoded.
        """
        n_buckets = self._buckets(self._bytes / WORD_BYTES)
        block_bytes = BLOCK_BYTES.get(self._spark)

        def count_block_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in chunks(batch["text"], block_bytes):
                    yield _bucket_keys(
                        *np.unique(extract_keys(texts), return_counts=True),
                        n_buckets,
                        np.int64,
                    )

        return (
            df.mapInArrow(count_block_keys, _bucket_schema("bigint"))
            .withColumn("relay", spark_partition_id() % self._relays)
            .groupBy("bucket", "relay")
            .applyInArrow(
                lambda bucket: finalize(*_sum_counts_by_key(bucket)[:2]), schema
            )
        )

    def with_counts[T: KeyedTexts](
        self, counts: DataFrame, parse: Parse[T], finalize: Finish[T], schema: str
    ) -> DataFrame:
        """Call ``finalize`` with each block, its parsed texts and each key's count in ``counts``.

        :param counts: the materialized output of ``count``. Missing keys have a count of zero.
        """
        n_buckets = self._buckets(self._bytes / WORD_BYTES + counts.count())

        def bucket_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["key"].to_numpy().view(np.uint64)
                order = np.argsort(keys)
                yield _bucket_keys(
                    keys[order], batch["count"].to_numpy()[order], n_buckets, np.int64
                )

        counts_by_bucket = counts.mapInArrow(
            bucket_counts, _bucket_schema("bigint")
        ).groupBy("bucket")
        responses = self._answer(
            self._ask(parse, n_buckets, "bigint"),
            lambda asked: asked.cogroup(counts_by_bucket).applyInArrow(
                _look_up_counts, _RESPONSE_SCHEMA
            ),
        )
        return self._finish(responses, parse, finalize, schema)

    def with_own_counts[T: KeyedTexts](
        self,
        parse: Parse[T],
        finalize: Finish[T],
        schema: str,
        bytes_per_key: int = WORD_BYTES,
    ) -> DataFrame:
        """Call ``finalize`` with each block, its parsed texts and each key's count in this corpus.

        To halve the shuffle, keys are truncated to 32 bits within a bucket, so about one in 4,000
        collides and shares a count. Counts are never underestimated and are consistent across blocks.
        """
        responses = self._answer(
            self._ask(parse, self._buckets(self._bytes / bytes_per_key), "int"),
            lambda asked: asked.applyInArrow(_respond_with_totals, _RESPONSE_SCHEMA),
        )
        return self._finish(responses, parse, finalize, schema)

    def meet(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        whole_rows: bool = False,
    ) -> DataFrame:
        """Cogroup the documents with ``side_input`` by block and apply ``func`` to each cogroup.

        :param whole_rows: also include the documents' other columns, packed by ``pack_columns``.
        """

        def sort_and_apply(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            sorted_block = block.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            return func(sorted_block, side_rows)

        cogrouped = self._grouped(whole_rows).cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(sort_and_apply, schema)

    def _grouped(self, whole_rows: bool = False) -> GroupedData:
        df = self._rows if whole_rows else self._rows.drop("row")
        return df.repartition("block").groupBy("block")

    @cached_property
    def _rows(self) -> DataFrame:
        """The documents with their assigned ``block``.

        Hashing cannot separate duplicates, so rows with a skewed id, including null, are assigned
        by position. Positions may differ between scans, so these assignments are materialized.
        """

        def assign_blocks(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
            block = pmod(xxhash64(*hash_cols), lit(self._blocks))
            return df.select("doc_id", "text", "row", block.alias("block"))

        keyed_df = self._documents.select(
            col("doc_id").cast("bigint"), col("text").cast("string"), pack_columns()
        ).withColumn("key", xxhash64("doc_id"))
        skewed_keys = (
            keyed_df.groupBy("key").count().filter(col("count") > _MAX_ROWS_PER_ID)
        )
        if skewed_keys.isEmpty():
            return assign_blocks(keyed_df, "doc_id", "text")
        skewed_keys = materialize(skewed_keys.select("key"), "frequent-ids")
        skewed_df = join_stored(keyed_df, skewed_keys, ["key"], "left_semi")
        rebalanced_df = materialize(
            assign_blocks(skewed_df, monotonically_increasing_id()), "frequent-rows"
        )
        non_skewed_df = join_stored(keyed_df, skewed_keys, ["key"], "left_anti")
        return assign_blocks(non_skewed_df, "doc_id", "text").unionByName(rebalanced_df)

    def _buckets(self, n_keys: float) -> int:
        return group_count(self._spark, n_keys, BUCKET_KEYS.get(self._spark))

    def _ask(self, parse: Parse, n_buckets: int, key_type: str) -> DataFrame:
        key_dtype = {"int": np.int32, "bigint": np.int64}[key_type]

        def build_requests(block: pa.Table) -> pa.Table:
            keys = parse(TextBuffer.of(block["text"])).keys
            bucketed = pa.table(
                _bucket_keys(*np.unique(keys, return_counts=True), n_buckets, key_dtype)
            )
            return bucketed.append_column(
                "block", pa.repeat(block["block"][0], len(bucketed))
            )

        return self._grouped().applyInArrow(
            build_requests, f"{_bucket_schema(key_type)}, block bigint"
        )

    def _answer(
        self, asked: DataFrame, respond_per_bucket: Callable[[GroupedData], DataFrame]
    ) -> DataFrame:
        """Return one response per request. A relay merges its blocks' requests and acts as a block."""
        if self._relays == 1:
            return respond_per_bucket(asked.groupBy("bucket"))
        by_relay = asked.withColumn("relay", col("block") % self._relays).groupBy(
            "bucket", "relay"
        )
        responses = respond_per_bucket(
            by_relay.applyInArrow(_merge_requests, asked.schema).groupBy("bucket")
        )
        return by_relay.cogroup(responses.groupBy("bucket", "block")).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )

    def _finish(
        self, responses: DataFrame, parse: Parse, finalize: Finish, schema: str
    ) -> DataFrame:
        def finalize_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            parsed = parse(TextBuffer.of(block["text"]))
            # Buckets are key ranges, so their responses line up with the sorted distinct keys.
            counts, _ = from_list_array(block_responses.sort_by("bucket")["counts"])
            return finalize(
                block, parsed, counts[np.unique(parsed.keys, return_inverse=True)[1]]
            )

        return self.meet(responses, finalize_block, schema)


def _bucket_schema(key_type: str) -> str:
    return f"bucket bigint, keys array<{key_type}>, counts array<bigint>"


def _bucket_keys(
    keys: np.ndarray, counts: np.ndarray, n_buckets: int, key_dtype: type
) -> pa.RecordBatch:
    """Range-partition sorted keys by their upper 32 bits, returning one row per bucket."""
    bucket_ids = ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    offsets = run_offsets(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "keys": to_list_array(keys.astype(key_dtype), offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _sum_counts_by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their total counts, and each input key's index into them."""
    keys, inverse = np.unique(from_list_array(table["keys"])[0], return_inverse=True)
    return (
        keys,
        np.bincount(inverse, from_list_array(table["counts"])[0]).astype(np.int64),
        inverse,
    )


def _respond_with_totals(asked: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_counts_by_key(asked)
    return _build_responses(asked, totals[inverse])


def _look_up_counts(asked: pa.Table, known: pa.Table) -> pa.Table:
    indices = pc.index_in(
        pc.list_flatten(asked["keys"]), pc.list_flatten(known["keys"])
    )
    counts = pc.list_flatten(known["counts"]).take(indices).fill_null(0)
    return _build_responses(asked, counts.to_numpy())


def _merge_requests(asked: pa.Table) -> pa.Table:
    keys, totals, _ = _sum_counts_by_key(asked)
    bucket = asked["bucket"][:1]
    relay = asked["relay"][:1]
    return pa.table(
        {"bucket": bucket, "keys": [keys], "counts": [totals], "block": relay}
    )


def _relay_responses(asked: pa.Table, answer: pa.Table) -> pa.Table:
    return _build_responses(
        asked, from_list_array(answer["counts"])[0][_sum_counts_by_key(asked)[2]]
    )


def _build_responses(asked: pa.Table, counts: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(pc.list_value_length(asked["keys"]).to_numpy())
    return asked.select(["block", "bucket"]).append_column(
        "counts", to_list_array(counts, offsets)
    )
