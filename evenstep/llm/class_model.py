"""Score texts with a class-based bigram language model.

A token's probability is ``P(class | previous class) * P(word | class)``. Texts are tokenized on
ASCII whitespace, with A to Z lowercased and one end-of-sequence (EOS) token appended. Words are
identified by a 64-bit key.

All word counts and classes are stored in a table. Every sufficiently frequent word is clustered
individually, with no cap on vocabulary size. Rare words are bucketed by suffix, which also provides
a class for out-of-vocabulary words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, row_number, when, xxhash64
from pyspark.sql.functions import col

from evenstep.llm.arrays import row_sums, mix64
from evenstep.llm.counting import Corpus
from evenstep.llm.exchange import TILES_SCHEMA, Shards, cluster_words, shard_count
from evenstep.llm.words import TextBuffer, WordSpans, hash_ranges
from evenstep.operators.joins import join_stored
from evenstep.sources.files import WorkTables

# Pseudocount added to every word, including unseen words.
SMOOTHING = 0.1

SCORES_SCHEMA = """doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double,
    perplexity double"""

_EOS_ID = 0
_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 1_024

# Ids are assigned in order: EOS, suffix buckets, then frequent words.
_FIRST_WORD_ID = 1 + _SUFFIX_BUCKETS


class _Tokens:
    """Token keys for a batch of texts. The low bits of a word's key encode its suffix bucket."""

    def __init__(self, texts: TextBuffer) -> None:
        words = WordSpans(texts.lowered())
        suffix_starts = np.maximum(words.starts, words.ends - _SUFFIX_BYTES)
        suffix_buckets = (
            hash_ranges(words.texts.data, suffix_starts, words.ends) % _SUFFIX_BUCKETS
        )
        keys = words.hashes - words.hashes % _SUFFIX_BUCKETS + suffix_buckets
        self.keys = np.insert(keys, words.offsets[1:], _EOS_ID)
        self.offsets = words.offsets + np.arange(len(words.offsets))

    @property
    def pools(self) -> np.ndarray:
        """The suffix bucket id of each token, or the EOS id for EOS tokens."""
        return np.where(
            self.keys == _EOS_ID, 0, 1 + (self.keys % _SUFFIX_BUCKETS).astype(np.int64)
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: a materialized ``(key, count, class)`` vocabulary and per-class statistics.

    ``pool_classes`` holds the classes of EOS and the suffix buckets, ``class_words`` the number of
    distinct training tokens per class, and ``class_pairs`` the class bigram counts.
    """

    vocabulary: DataFrame
    pool_classes: np.ndarray
    class_words: np.ndarray
    class_pairs: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_classes: int = 64,
        min_count: int = 20,
        sweeps: int = 3,
    ) -> ClassModel:
        """Count the unigrams and bigrams in the ``text`` column and cluster the words.

        Null texts are treated as empty, and duplicate rows are all counted. A model fitted on an
        empty corpus is uniform over EOS and the suffix buckets.

        :param min_count: minimum number of occurrences for a word to be clustered individually.
        """
        if n_classes < 2:
            raise ValueError("there must be two classes or more")
        if "doc_id" not in documents.columns:
            # During training, ids are only used to partition the texts into blocks.
            documents = documents.select(xxhash64("text").alias("doc_id"), "text")
        corpus = Corpus(documents)
        with WorkTables(
            documents.sparkSession, "vocabulary"
        ) as work, corpus.small_batches():
            counts = work.store(
                corpus.gathered(corpus.count(lambda texts: _Tokens(texts).keys))
            )
            is_frequent = (col("key") != _EOS_ID) & (col("count") >= min_count)
            frequent_words, shards = _assign_word_ids(
                corpus, counts.filter(is_frequent), work
            )
            tiles = _count_bigrams(corpus, frequent_words, shards, work)
            classes, class_bigrams = cluster_words(
                tiles, shards, n_classes, sweeps, work
            )

            buckets = (
                classes.filter(col("number") < _FIRST_WORD_ID)
                .toArrow()
                .sort_by("number")
            )
            bucket_classes = buckets["class"].to_numpy()
            used_classes = np.union1d(
                bucket_classes, np.flatnonzero(class_bigrams.sum(axis=1))
            )
            class_id_map = used_classes.searchsorted(np.arange(n_classes))
            bucket_id = when(col("key") == _EOS_ID, 0).otherwise(
                1 + pmod("key", lit(_SUFFIX_BUCKETS))
            )
            words = frequent_words.unionByName(
                counts.filter(~is_frequent).withColumn("number", bucket_id)
            )
            class_id = lit(class_id_map.tolist())[col("class")].alias("class")
            vocabulary = join_stored(words, classes, ["number"]).select(
                "key", "count", class_id
            )
            vocabulary = work.keep(work.store(vocabulary))
        class_sizes = dict(vocabulary.groupBy("class").count().collect())
        class_words = np.array(
            [class_sizes.get(index, 0) for index in range(len(used_classes))]
        )
        return cls(
            vocabulary,
            class_id_map[bucket_classes],
            class_words,
            class_bigrams[np.ix_(used_classes, used_classes)],
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.class_pairs.sum())

    def class_masses(self) -> np.ndarray:
        """Return the sum of smoothed word counts for each class.

        Each suffix bucket adds one entry for an unseen word. EOS has one entry, seen or not.
        """
        vocab_sizes = self.class_words + np.bincount(
            self.pool_classes, minlength=len(self.class_words)
        )
        vocab_sizes[0] = 1
        return self.class_pairs.sum(axis=1) + SMOOTHING * vocab_sizes

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities, smoothed toward the class priors."""
        masses = self.class_masses()
        smoothed = self.class_pairs + len(masses) * masses / masses.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return a ``SCORES_SCHEMA`` row per ``(doc_id, text)``; a null text is scored as EOS only.

        ``score`` is the text's log10 probability and ``perplexity`` its inverse probability per
        token. ``unigram_score`` ignores classes and context, and ``n_known`` counts the tokens seen
        in training. Ids are passed through, so they may be null or duplicated.
        """
        bucket_classes = self.pool_classes
        n_classes = len(self.class_pairs)
        log_weights = np.log10(self.transitions() / self.class_masses())
        log_total = np.log10(self.n_tokens + SMOOTHING * (self.class_words.sum() + 1))

        def score_block(
            block: pa.Table, tokens: _Tokens, packed_values: np.ndarray
        ) -> pa.Table:
            counts, class_ids = np.divmod(packed_values, n_classes)
            class_ids = np.where(counts > 0, class_ids, bucket_classes[tokens.pools])
            n_tokens = np.diff(tokens.offsets)
            log_counts = row_sums(np.log10(counts + SMOOTHING), tokens.offsets)
            # Every text ends with EOS, so rolling makes EOS the context of each text's first token.
            scores = log_counts + row_sums(
                log_weights[np.roll(class_ids, 1), class_ids], tokens.offsets
            )
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": row_sums(counts > 0, tokens.offsets),
                    "unigram_score": log_counts - n_tokens * log_total,
                    "score": scores,
                    "perplexity": 10 ** (-scores / n_tokens),
                }
            )

        # Pack each word's count and class into a single integer for the lookup.
        packed_value = (col("count") * n_classes + col("class")).alias("count")
        lookup_df = self.vocabulary.select("key", packed_value)
        corpus = Corpus(documents)
        return corpus.gathered(
            corpus.with_counts(lookup_df, _Tokens, score_block, SCORES_SCHEMA)
        )


def _assign_word_ids(
    corpus: Corpus, words: DataFrame, work: WorkTables
) -> tuple[DataFrame, Shards]:
    """Materialize the words with an id (``number``), sharded by hash and ranked by frequency."""
    n_shards = shard_count(words.sparkSession, _FIRST_WORD_ID + words.count())
    shard = pmod(xxhash64("key"), lit(n_shards))
    rank = (
        row_number().over(Window.partitionBy(shard).orderBy(desc("count"), "key")) - 1
    )
    word_id = _FIRST_WORD_ID + rank.cast("bigint") * n_shards + shard
    indexed_df = work.store(corpus.gathered(words.withColumn("number", word_id)))
    max_id = indexed_df.agg(F.max("number")).first()[0] or _FIRST_WORD_ID
    return indexed_df, Shards(n_shards, max_id // n_shards + 1)


def _count_bigrams(
    corpus: Corpus, frequent_words: DataFrame, shards: Shards, work: WorkTables
) -> DataFrame:
    """Materialize bigram counts as ``TILES_SCHEMA`` rows. Rare words use their suffix bucket id."""

    def encode(block: pa.Table, tokens: _Tokens, token_ids: np.ndarray) -> pa.Table:
        token_ids = np.where(token_ids > 0, token_ids, tokens.pools).astype(np.uint32)
        encoded_texts = TextBuffer(
            token_ids.tobytes(), tokens.offsets * token_ids.itemsize
        )
        return pa.table({"text": pa.array(list(encoded_texts), pa.binary())})

    def to_bigram_keys(encoded_texts: TextBuffer) -> np.ndarray:
        token_ids = np.frombuffer(encoded_texts.data, np.uint32)
        return shards.pair_keys(np.roll(token_ids, 1), token_ids)

    lookup_df = frequent_words.select("key", col("number").alias("count"))
    # Materialize the encoded texts to free the lookup's shuffle files before the bigram shuffle.
    encoded_df = work.store(
        corpus.with_counts(lookup_df, _Tokens, encode, "text binary")
    )
    bigram_counts = corpus.count_by_bucket(
        encoded_df, to_bigram_keys, shards.tiles, TILES_SCHEMA
    )
    tiles = work.store(corpus.gathered(bigram_counts))
    work.release(encoded_df)
    return tiles
