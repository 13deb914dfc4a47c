"""Test the class-based model against plain counts and a synthetic language with known classes."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat

from evenstep.llm.class_model import SMOOTHING, ClassModel, _Tokens
from evenstep.llm.counting import BLOCK_BYTES, BUCKET_KEYS, RELAY_BLOCKS
from evenstep.llm.exchange import SHARD_WORDS, best_class, likelihood
from evenstep.llm.queries import class_model_scores
from evenstep.llm.words import TextBuffer, chunks
from evenstep.session import configured
from evenstep.settings import BROADCAST_BYTES
from evenstep.sources.files import WorkTables
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    generate_mixed_texts,
    table,
)


def generate_sentences(rng, n_sentences):
    """Generate three-word sentences, with a separate eight-word vocabulary for each position."""
    return " ".join(
        f"{prefix}{rng.randrange(8)}" for _ in range(n_sentences) for prefix in "abc"
    )


def test_query_counts_match_python_reference(spark, folder_of):
    texts = generate_mixed_texts()
    tokens = [[*WORD_PATTERN.findall(lower_ascii(text)), None] for text in texts]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    rows = collect_sorted_by_id(
        class_model_scores(spark, folder_of(documents=documents(spark, texts)))
    )
    for row, doc_tokens, is_held_out in zip(rows, tokens, held_out, strict=True):
        assert row[1:5] == (
            is_held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        expected_score = sum(
            math.log10((counts[token] + 0.1) / total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(expected_score)
        assert -math.inf < row.score < 0


def test_best_class_matches_brute_force_likelihood():
    rng = np.random.default_rng(0)
    for _ in range(50):
        tokens, classes = rng.integers(12, size=150), np.append(
            0, rng.integers(1, 5, size=11)
        )
        bigrams = np.zeros((12, 12))
        np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
        assignments = [
            np.eye(5)[np.append(classes[:11], target)] for target in range(5)
        ]
        pair_counts = [
            assignment.T @ bigrams @ assignment for assignment in assignments
        ]
        fixed_classes = assignments[0][:11]
        successors = bigrams[11, :11] @ fixed_classes
        predecessors = bigrams[:11, 11] @ fixed_classes
        chosen = best_class(
            pair_counts[classes[11]],
            classes[11],
            successors,
            predecessors,
            bigrams[11, 11],
        )
        assert likelihood(pair_counts[chosen]) == pytest.approx(
            max(map(likelihood, pair_counts[1:]))
        )


def test_model_learns_word_classes_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    train_df = documents(
        spark, [generate_sentences(rng, 50) for _ in range(40)] + ["one rare text"]
    )
    model = ClassModel.fit(train_df, n_classes=8)

    words = generate_sentences(rng, 200).split()
    rows = [(1, " ".join(words)), (None, " ".join(rng.sample(words, len(words))))]
    original, duplicate, shuffled = collect_sorted_by_id(
        model.score(table(spark, "doc_id bigint, text string", [rows[0], *rows]))
    )
    assert original == duplicate and original.unigram_score == pytest.approx(
        shuffled.unigram_score
    )
    assert original.perplexity < 9 and shuffled.perplexity > 24

    _, counts, classes = (
        column.to_numpy() for column in model.vocabulary.toArrow().columns
    )
    n_classes = len(model.class_masses())
    seen_mass = np.bincount(classes, counts + SMOOTHING, n_classes)
    unseen_mass = SMOOTHING * np.bincount(model.pool_classes[1:], minlength=n_classes)
    assert model.transitions() @ (
        (seen_mass + unseen_mass) / model.class_masses()
    ) == pytest.approx(1)


def test_clusters_every_frequent_word_by_context(spark):
    # All 10,000 words share a suffix, so only context distinguishes nouns from verbs.
    def build_phrases(context, pos_tag):
        return " ".join(
            f"{context} {pos_tag}{i}ing {context}-end" for i in range(5_000)
        )

    train_texts = [build_phrases("the", "noun"), build_phrases("to", "verb")]
    model = ClassModel.fit(documents(spark, train_texts * 20), n_classes=16)
    eval_texts = [
        f"the noun0ing the-end {context} {pos_tag}{i}ing {context}-end"
        for pos_tag, contexts in (("noun", ("the", "to")), ("verb", ("to", "the")))
        for i in range(5_000)
        for context in contexts
    ]
    scores = np.array(
        [
            row.score
            for row in collect_sorted_by_id(model.score(documents(spark, eval_texts)))
        ]
    )
    assert (scores[::2] > scores[1::2] + 1).sum() == 10_000


def test_class_pair_counts_match_reference_above_broadcast_threshold(spark):
    rng = random.Random(1)
    texts = [f"{generate_sentences(rng, 50)} a1 a1 rare{i}" for i in range(40)]
    limits = {SHARD_WORDS: 200, BROADCAST_BYTES: 1, BLOCK_BYTES: 2_000}
    limits |= {BUCKET_KEYS: 100, RELAY_BLOCKS: 4}
    with configured(spark, {limit.key: value for limit, value in limits.items()}):
        model = ClassModel.fit(documents(spark, texts), n_classes=8, sweeps=1)
    class_by_key = dict(model.vocabulary.select("key", "class").collect())
    keys = _Tokens(TextBuffer.joining([text.encode() for text in texts])).keys.view(
        np.int64
    )
    token_classes = np.array([class_by_key[key] for key in keys])
    expected = np.zeros_like(model.class_pairs)
    np.add.at(expected, (np.roll(token_classes, 1), token_classes), 1)
    assert model.class_pairs.tolist() == expected.tolist()


def test_model_fit_on_empty_input_can_score(spark):
    model = ClassModel.fit(documents(spark, []), sweeps=1)
    (row,) = model.score(documents(spark, ["new words"])).collect()
    assert (row.n_tokens, row.n_known, row.perplexity) == (3, 0, pytest.approx(1_025))
    assert model.score(documents(spark, [])).collect() == []


def test_small_results_are_coalesced_into_one_file(spark, monkeypatch):
    file_counts = Counter()
    original_store = WorkTables.store
    rng = random.Random(2)

    def store_and_count_files(work_tables, df):
        stored_df = original_store(work_tables, df)
        file_counts[stored_df.columns[-1]] = max(
            file_counts[stored_df.columns[-1]], len(stored_df.inputFiles())
        )
        return stored_df

    monkeypatch.setattr(WorkTables, "store", store_and_count_files)
    input_df = documents(
        spark, [f"{generate_sentences(rng, 50)} rare{i}" for i in range(40)]
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BLOCK_BYTES.key: 2_000,
    }
    with configured(spark, no_coalesce_conf | {BUCKET_KEYS.key: 100}):
        scores = ClassModel.fit(input_df, n_classes=8, sweeps=1).score(input_df)
        assert scores.rdd.getNumPartitions() == 1
    assert [
        file_counts[last_column]
        for last_column in ("count", "number", "counts", "classes")
    ] == [1, 1, 1, 1]


def test_workers_receive_long_texts_in_bounded_batches(spark, monkeypatch):
    def check_size_and_chunk(column, size):
        assert column.nbytes < 2 * size
        return chunks(column, size)

    monkeypatch.setattr("evenstep.llm.counting.chunks", check_size_and_chunk)
    text = repeat(lit(f"{'x' * 99} "), 1_000).alias("text")
    input_df = spark.range(0, 120, 1, 1).select(col("id").alias("doc_id"), text)
    assert ClassModel.fit(input_df, sweeps=0).n_tokens == 120 * 1_001
