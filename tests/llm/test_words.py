"""Check vectorized tokenization against a regex, and block-wise counts against ``Counter``."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from evenstep.llm.counting import BLOCK_BYTES, BUCKET_KEYS, RELAY_BLOCKS, Corpus
from evenstep.llm.tables import with_group_totals
from evenstep.llm.words import TextBuffer, WordSpans, chunks
from evenstep.session import configured
from evenstep.sources.files import materialize
from tests.llm.corpus import WORD_PATTERN, documents, generate_mixed_texts

TEXTS = st.lists(st.none() | st.text("ab é\n\x00", max_size=60), max_size=8)


@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = WordSpans(TextBuffer.of(pa.array(texts, pa.string())))
    expected = [WORD_PATTERN.findall(text or "") for text in texts]
    actual = [words.phrase(start, 1).decode() for start in range(len(words))]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_long_words_differing_in_last_byte_have_distinct_hashes():
    words = WordSpans(
        TextBuffer.joining(
            [b"a" * size + suffix for size in range(90) for suffix in (b"b", b"c")]
        )
    )
    assert len(set(words.hashes)) == 180


@given(TEXTS, st.integers(1, 50))
def test_chunks_preserve_text_boundaries_and_order(texts, chunk_size):
    text_chunks = chunks(pa.array(texts, pa.string()), chunk_size)
    assert [text.decode() for chunk in text_chunks for text in chunk] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize("relay_blocks", [4, 100])
def test_counts_are_independent_of_block_bucket_and_relay_limits(spark, relay_blocks):
    def parse(texts):
        return SimpleNamespace(keys=WordSpans(texts).hashes)

    def build_counts_table(block, parsed, counts):
        return pa.table({"key": parsed.keys.view(np.int64), "count": counts})

    texts = generate_mixed_texts()
    schema = "key bigint, count bigint"
    expected = Counter(
        parse(TextBuffer.of(pa.array(texts))).keys.view(np.int64).tolist()
    )
    limits = {
        BLOCK_BYTES.key: 20_000,
        BUCKET_KEYS.key: 9_000,
        RELAY_BLOCKS.key: relay_blocks,
    }
    with configured(spark, limits):
        corpus = Corpus(documents(spark, texts))
        counts_df = materialize(corpus.count(lambda batch: parse(batch).keys), "counts")
        joined_counts_df = corpus.with_counts(
            counts_df, parse, build_counts_table, schema
        ).distinct()
        corpus_counts_df = corpus.with_own_counts(
            parse, build_counts_table, schema
        ).distinct()
    for actual_df in (counts_df, joined_counts_df, corpus_counts_df):
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected.items())


def test_group_totals_keep_hot_key_distributed_across_partitions(spark):
    skewed_df = spark.range(8_000).select(lit("hot").alias("key"), "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_group_totals(skewed_df, "key", "id", total=(F.sum, "id"))
        partition_stats = (
            totals_df.groupBy(spark_partition_id(), "total").count().collect()
        )
    assert {row.total for row in partition_stats} == {sum(range(8_000))}
    assert max(row["count"] for row in partition_stats) < 4_000
