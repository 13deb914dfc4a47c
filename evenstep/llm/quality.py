"""Filter documents with a cascade of quality rules that short-circuits on the first failure.

Each rule's cost and rejections are profiled on a sample. The rule with the most rejections per
second runs first, and later rules only evaluate documents that have passed so far. Rule order
affects runtime and which rule a rejection is attributed to, but never whether a document passes.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from evenstep.llm.arrays import ranges_to_mask, is_duplicated, row_sums
from evenstep.llm.tables import bounded_sample
from evenstep.llm.words import TextBuffer, WordSpans, byte_class, make_text_udf

PHRASE_WORDS = 5


class QualityMetrics:
    """Lazily computed, cached ``METRICS`` for a batch of texts, looked up by name."""

    def __init__(
        self, texts: TextBuffer, cached_metrics: dict[str, np.ndarray] | None = None
    ) -> None:
        self.texts = texts
        self._known = dict(cached_metrics or {})

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = METRICS[name](self)
        return self._known[name]

    @cached_property
    def words(self) -> WordSpans:
        return WordSpans(self.texts)

    @cached_property
    def lines(self) -> list[list[bytes]]:
        """The non-blank lines of each text."""
        return [
            [line for line in text.split(b"\n") if line.strip()] for text in self.texts
        ]

    def only(self, mask: np.ndarray) -> QualityMetrics:
        """Return the subset of texts selected by ``mask``, preserving their cached metrics."""
        cached_metrics = {name: values[mask] for name, values in self._known.items()}
        return QualityMetrics(
            TextBuffer.joining(list(compress(self.texts, mask))), cached_metrics
        )


def _count_bytes(pattern: bytes) -> Callable[[QualityMetrics], np.ndarray]:
    lookup_table = byte_class(pattern)
    return lambda of: np.array(
        [text.translate(lookup_table).count(1) for text in of.texts], np.int64
    )


def _count_repeated_words(of: QualityMetrics) -> np.ndarray:
    ngram_starts, hashes = of.words.ngrams(PHRASE_WORDS)
    duplicate_starts = ngram_starts[
        is_duplicated(hashes + of.words.owners[ngram_starts].astype(np.uint64))
    ]
    return row_sums(
        ranges_to_mask(
            len(of.words), duplicate_starts, duplicate_starts + PHRASE_WORDS
        ),
        of.words.offsets,
    )


# Words are split on ASCII whitespace. Bytes 0x80 to 0xBF are UTF-8 continuation bytes.
METRICS: dict[str, Callable[[QualityMetrics], np.ndarray]] = {
    "n_words": lambda of: np.diff(of.words.offsets),
    "word_chars": _count_bytes(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": _count_bytes(rb"[#*$%&|<>]"),
    "n_capitals": _count_bytes(rb"[A-Z]"),
    "n_digits": _count_bytes(rb"[0-9]"),
    "n_lines": lambda of: np.array([len(lines) for lines in of.lines], np.int64),
    "n_dup_lines": lambda of: np.array(
        [len(lines) - len(set(lines)) for lines in of.lines], np.int64
    ),
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate.

    Rules that only compare metrics can also be applied to a DataFrame of metric columns.
    """

    name: str
    rejects: Callable[[QualityMetrics], np.ndarray]


TOO_SHORT = QualityRule("too_short", lambda of: of["n_words"] < 10)
REPETITIVE = QualityRule(
    "repetitive", lambda of: 100 * of["n_repeat_words"] > 20 * of["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("short_words", lambda of: of["word_chars"] < 2 * of["n_words"]),
    QualityRule("long_words", lambda of: of["word_chars"] > 15 * of["n_words"]),
    QualityRule("symbols", lambda of: 100 * of["n_symbols"] > 20 * of["n_words"]),
    QualityRule("capitals", lambda of: 100 * of["n_capitals"] > 40 * of["word_chars"]),
    QualityRule("digits", lambda of: 100 * of["n_digits"] > 50 * of["word_chars"]),
    QualityRule(
        "duplicate_lines", lambda of: 100 * of["n_dup_lines"] > 40 * of["n_lines"]
    ),
)


@dataclass(frozen=True)
class FilterCascade:
    """Quality rules in evaluation order, and the metrics to report for every document.

    Null text is treated as empty, so all its metrics are zero. Rows are evaluated independently.
    """

    rules: Sequence[QualityRule] = RULES
    reported: Sequence[str] = ()

    def tuned(self, documents: DataFrame, sample_size: int = 2_000) -> FilterCascade:
        """Return the cascade with rules reordered by profiling up to ``sample_size`` documents."""
        profile_udf = make_text_udf(
            self._try_rules, "rejected array<boolean>, seconds array<double>"
        )
        sample = bounded_sample(documents.select("text"), sample_size)
        profile_rows = [
            row[0] for row in sample.select(profile_udf(col("text"))).collect()
        ]
        if not profile_rows:
            return self
        rejected = np.array([row.rejected for row in profile_rows])
        cpu_seconds = np.array([row.seconds for row in profile_rows]).sum(axis=0)
        order = order_rules(rejected, cpu_seconds)
        return FilterCascade([self.rules[index] for index in order], self.reported)

    def judge(self, text: Column) -> Column:
        """Return a struct of the reported metrics, ``kept`` and ``rejected_by`` (null if kept)."""
        metric_fields = "".join(f"{name} bigint, " for name in self.reported)
        return make_text_udf(
            self._run, f"{metric_fields}kept boolean, rejected_by string"
        )(text)

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows whose ``text`` passes every rule, preserving all columns."""
        return documents.filter(self.judge(col("text"))["kept"])

    def _run(self, texts: TextBuffer) -> dict[str, np.ndarray]:
        passing_indices, metrics = np.arange(len(texts)), QualityMetrics(texts)
        reported_metrics = {name: metrics[name] for name in self.reported}
        rejected_by = np.full(len(texts), None)
        for rule in self.rules:
            rejected = rule.rejects(metrics)
            if rejected.any():
                rejected_by[passing_indices[rejected]] = rule.name
                passing_indices, metrics = passing_indices[~rejected], metrics.only(
                    ~rejected
                )
        return reported_metrics | {
            "kept": np.equal(rejected_by, None),
            "rejected_by": rejected_by,
        }

    def _try_rules(self, texts: TextBuffer) -> dict[str, list]:
        """Profile each rule independently on all texts.

        Reported metrics are always computed, so their cost is excluded from the timings.
        """
        metrics = QualityMetrics(texts)
        reported_metrics = {name: metrics[name] for name in self.reported}
        rejected = np.zeros((len(texts), len(self.rules)), bool)
        cpu_seconds = []
        for index, rule in enumerate(self.rules):
            start_time = time.thread_time()
            rejected[:, index] = rule.rejects(QualityMetrics(texts, reported_metrics))
            cpu_seconds.append((time.thread_time() - start_time) / len(texts))
        return {"rejected": rejected.tolist(), "seconds": [cpu_seconds] * len(texts)}


def order_rules(rejected: np.ndarray, cpu_seconds: np.ndarray) -> list[int]:
    """Greedily order rules by rejections per second among documents that pass the earlier rules.

    :param rejected: boolean matrix with one row per sampled document and one column per rule.
    :param cpu_seconds: each rule's cost. Rules with no additional rejections go cheapest first.
    """
    order = []
    remaining_rules = np.argsort(cpu_seconds, kind="stable").tolist()
    while remaining_rules:
        rejections_per_second = rejected[:, remaining_rules].sum(axis=0) / np.maximum(
            cpu_seconds[remaining_rules], 1e-9
        )
        order.append(remaining_rules.pop(rejections_per_second.argmax()))
        rejected = rejected[~rejected[:, order[-1]]]
    return order
