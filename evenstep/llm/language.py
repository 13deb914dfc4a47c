"""Span-level language identification.

A naive Bayes model scores each word in each language. Candidates are limited to the languages that
use the scripts found in the text. Viterbi decoding over the words then labels the spans, with a
penalty for every language switch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    create_map,
    desc,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.functions import col

from evenstep.llm.letters import FEATURE_BITS, N_SCRIPTS, LetterWords, script_table
from evenstep.llm.words import TextBuffer, chunks, make_text_udf

UNDETERMINED = "und"

# The model takes half a megabyte per language, so this limits the broadcast size.
MAX_LANGUAGES = 256

PREDICTION_SCHEMA = (
    "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
)

_N_FEATURES = 2**FEATURE_BITS
_TRAINING_GROUP_DOCUMENTS = 2_000

# Smoothing: the probability mass reserved for features unseen in a language's training data.
_UNSEEN_SHARE = 0.02

# A language is considered to use a script if more than this fraction of its words are in it.
_MIN_SCRIPT_SHARE = 0.05

# Scores are integers in hundredths of a nat, so sums are exact. A word's features overlap and
# count each letter about three times.
_UNITS_PER_NAT = 100
_OVERLAP = 3

# Maximum penalty, in nats, that one word can give a language. Words in a script that the language
# does not use get the full penalty.
_MAX_EVIDENCE = 12

# Batch sizes, in words, that bound the int64 arrays held for all languages at once.
_VITERBI_WORDS = 1_024
_SCORED_WORDS = 16_384


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its languages, most frequent first, and its broadcast lookup tables."""

    languages: list[str]
    tables: Broadcast

    @classmethod
    def fit(cls, documents: DataFrame, sample_size: int = 10_000) -> LanguageModel:
        """Train on ``(text, lang)`` rows, ignoring those with a null or with the lang ``und``.

        :param sample_size: languages with more documents are downsampled to about this many, by
            a hash of the text. Duplicate texts count once.
        """
        labelled_df = documents.select(
            col("lang").cast("string"), col("text").cast("string")
        ).dropna()
        labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
        doc_counts = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
        doc_counts = dict(doc_counts.limit(MAX_LANGUAGES + 1).collect())
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        script_lookup = script_table()
        weights = np.zeros((len(doc_counts), _N_FEATURES), np.int16)
        uses_script = np.zeros((len(doc_counts), N_SCRIPTS), bool)
        if doc_counts:
            for profile in _profiles(
                _sample_training_data(labelled_df, doc_counts, sample_size),
                script_lookup,
            ).collect():
                lang_index = list(doc_counts).index(profile.lang)
                weights[lang_index] = np.frombuffer(profile.weights, np.int16)
                uses_script[lang_index] = profile.writes
        tables = documents.sparkSession.sparkContext.broadcast(
            (script_lookup, weights, uses_script)
        )
        return cls(list(doc_counts), tables)

    def identify(self, text: Column, switch_penalty: float = 15.0) -> Column:
        """Return a ``PREDICTION_SCHEMA`` struct with the text's dominant language and its spans.

        Span offsets are in code points, and the dominant language is the one with the most letters.
        ``score`` is that language's fraction of the letters, times the probability that its spans
        are in that language rather than another candidate.

        A text that is null or has no letters gets ``und`` with score zero, as does every text if
        the model has no languages. A text written only in scripts that no language uses gets the
        most frequent language with score zero. Ties go to the more frequent language. Only trained
        languages are candidates: an unknown language in the same script is labelled as the closest.

        :param switch_penalty: the cost, in nats, of switching language between words.
        """
        if switch_penalty <= 0:
            raise ValueError(f"switch_penalty must be positive, not {switch_penalty}")
        languages, tables = self.languages, self.tables
        penalty = max(1, round(switch_penalty * _UNITS_PER_NAT))

        def predict(texts: TextBuffer) -> dict[str, tuple]:
            predictions = _predict(texts, languages, penalty, *tables.value)
            return dict(zip(("lang", "score", "spans"), zip(*predictions)))

        return make_text_udf(predict, PREDICTION_SCHEMA)(
            make_valid_utf8(text.cast("string"))
        )

    def filter(self, documents: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Keep rows whose ``text`` has a language score of at least ``min_score``, unchanged."""
        return documents.filter(self.identify(col("text"))["score"] >= min_score)


def viterbi(
    score_batches: Iterable[np.ndarray], penalty: int
) -> list[tuple[int, int, int]]:
    """Return the ``(lang_index, start, end)`` spans of the highest-scoring path.

    Each batch is an integer score matrix of languages by words. A switch always comes from the
    best path so far, so backtracking needs only two values per word: that path's language and the
    index of the word where it switched to that language.
    """
    best_langs = []
    span_starts = []
    n_words = 0
    path_scores = 0
    last_switch = 0
    for scores in score_batches:
        path_scores, is_switch = _extend_paths(path_scores, scores, penalty)
        word_indices = np.arange(scores.shape[1])
        batch_best_langs = path_scores.argmax(axis=0)
        last_switch = np.maximum.accumulate(
            np.where(is_switch, n_words + word_indices, last_switch), axis=1
        )
        best_langs.append(batch_best_langs)
        span_starts.append(last_switch[batch_best_langs, word_indices])
        n_words = n_words + len(word_indices)
        path_scores = path_scores[:, -1:]
        last_switch = last_switch[:, -1:]
    best_langs = np.concatenate(best_langs)
    span_starts = np.concatenate(span_starts)
    spans = []
    end = n_words
    while end:
        spans.append((int(best_langs[end - 1]), int(span_starts[end - 1]), end))
        end = spans[-1][1]
    return spans[::-1]


def _extend_paths(
    initial_scores: np.ndarray | int, scores: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best path score per language and word, and whether that path switches there.

    A path's score is the language's cumulative sum plus a *gain*, the largest advantage accumulated
    before switching to that language. Gains are running maxima, so they can be vectorized across
    words. Each iteration allows one more switch, until the gains converge.
    """
    prefix_sums = np.zeros((len(scores), scores.shape[1] + 1), np.int64)
    scores.cumsum(axis=1, out=prefix_sums[:, 1:])
    gains = np.full_like(prefix_sums, initial_scores)
    while True:
        path_scores = prefix_sums + gains
        switch_gains = path_scores.max(axis=0)[:-1] - penalty - prefix_sums[:, :-1]
        if (switch_gains <= gains[:, 1:]).all():
            return path_scores[:, 1:], gains[:, 1:] > gains[:, :-1]
        np.maximum(
            gains[:, 1:], np.maximum.accumulate(switch_gains, axis=1), out=gains[:, 1:]
        )


def _sample_training_data(
    labelled_df: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample distinct ``(lang, text)`` rows, with a ``group`` key to split languages over tasks."""
    doc_count = create_map(
        *(lit(part) for entry in doc_counts.items() for part in entry)
    )[col("lang")]
    hash_bucket = pmod(xxhash64("text"), doc_count)
    sample_df = labelled_df.filter(hash_bucket < sample_size)
    group = floor(hash_bucket / _TRAINING_GROUP_DOCUMENTS).alias("group")
    return sample_df.select(
        "lang", group, make_valid_utf8("text").alias("text")
    ).distinct()


def _profiles(sample_df: DataFrame, script_lookup: np.ndarray) -> DataFrame:
    """Compute each language's feature ``weights`` and ``writes``, a mask of the scripts it uses."""

    def count_features(group: pa.Table) -> pa.Table:
        feature_counts = np.zeros(_N_FEATURES)
        script_counts = np.zeros(N_SCRIPTS)
        for texts in chunks(group["text"]):
            words = LetterWords(texts, script_lookup)
            frequencies = np.bincount(words.kinds)
            script_counts += np.bincount(words.scripts, frequencies, N_SCRIPTS)
            frequencies = frequencies.repeat(np.diff(words.feature_offsets))
            feature_counts += np.bincount(words.features, frequencies, _N_FEATURES)
        counts = np.concatenate((feature_counts, script_counts)).tobytes()
        return pa.table({"lang": group["lang"][:1], "counts": [counts]})

    def compute_weights(groups: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(buffer) for buffer in groups["counts"].to_pylist())
        feature_counts, script_counts = np.split(counts, [_N_FEATURES])
        # Interpolate with a uniform distribution so that an unseen feature has the same weight in
        # every language, regardless of training set size.
        observed_probs = (
            (1 - _UNSEEN_SHARE) * feature_counts / max(1, feature_counts.sum())
        )
        weights = (
            np.log(observed_probs + _UNSEEN_SHARE / _N_FEATURES)
            * _UNITS_PER_NAT
            / _OVERLAP
        )
        return pa.table(
            {
                "lang": groups["lang"][:1],
                "weights": [weights.round().astype(np.int16).tobytes()],
                "writes": [script_counts > _MIN_SCRIPT_SHARE * script_counts.sum()],
            }
        )

    partial_counts = sample_df.groupBy("lang", "group").applyInArrow(
        count_features, "lang string, counts binary"
    )
    schema = "lang string, weights binary, writes array<boolean>"
    return partial_counts.groupBy("lang").applyInArrow(compute_weights, schema)


def _predict(
    texts: TextBuffer,
    languages: list[str],
    penalty: int,
    script_lookup: np.ndarray,
    weights: np.ndarray,
    uses_script: np.ndarray,
) -> list[tuple[str, float, list]]:
    words = LetterWords(texts, script_lookup)
    if not languages or not len(words.kinds):
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    scores = _word_scores(words, weights, uses_script)
    is_known_script = uses_script.any(axis=0)

    def iter_score_batches(
        word_ids: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start in range(0, len(word_ids), _VITERBI_WORDS):
            yield scores.take(word_ids[start : start + _VITERBI_WORDS], axis=1)[
                candidates
            ]

    def predict_text(word_slice: slice) -> tuple[str, float, list]:
        word_ids = words.kinds[word_slice]
        starts = words.starts[word_slice]
        ends = words.ends[word_slice]
        if not len(word_ids):
            return UNDETERMINED, 0.0, []
        scripts = words.scripts[word_ids]
        candidates = np.flatnonzero(
            uses_script @ np.bincount(scripts, minlength=N_SCRIPTS)
        )
        if not len(candidates):
            return languages[0], 0.0, []
        spans = viterbi(iter_score_batches(word_ids, candidates), penalty)
        path = np.repeat(
            [lang_index for lang_index, _, _ in spans],
            [end - start for _, start, end in spans],
        )
        letter_counts = np.bincount(path, (ends - starts) * is_known_script[scripts])
        dominant_index = letter_counts.argmax()
        dominant_batches = iter_score_batches(
            word_ids[path == dominant_index], candidates
        )
        log_likelihoods = (
            sum(batch.sum(axis=1) for batch in dominant_batches) / _UNITS_PER_NAT
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max())
        score = (
            letter_counts[dominant_index]
            / (ends - starts).sum()
            * odds[dominant_index]
            / odds.sum()
        )
        labelled_spans = [
            (languages[candidates[lang_index]], starts[start], ends[end - 1])
            for lang_index, start, end in spans
        ]
        return languages[candidates[dominant_index]], score, labelled_spans

    return [predict_text(slice(*bounds)) for bounds in pairwise(words.offsets.tolist())]


def _word_scores(
    words: LetterWords, weights: np.ndarray, uses_script: np.ndarray
) -> np.ndarray:
    """Score each distinct word in each language, relative to the word's best-scoring language."""
    min_score = -_MAX_EVIDENCE * _UNITS_PER_NAT
    relative_scores = np.empty((len(weights), len(words.scripts)), np.int16)
    for batch_start in range(0, len(words.scripts), _SCORED_WORDS):
        batch = slice(batch_start, batch_start + _SCORED_WORDS)
        offsets = words.feature_offsets[batch_start : batch.stop + 1]
        features, starts = (
            words.features[offsets[0] : offsets[-1]],
            offsets[:-1] - offsets[0],
        )
        scores = np.stack(
            [
                np.add.reduceat(lang_weights[features].astype(np.int64), starts)
                for lang_weights in weights
            ]
        )
        clipped_scores = np.maximum(scores - scores.max(axis=0), min_score)
        relative_scores[:, batch] = np.where(
            uses_script[:, words.scripts[batch]], clipped_scores, min_score
        )
    return relative_scores
