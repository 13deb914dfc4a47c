"""Test quality metrics against a Python reference, plus filter cascade ordering and results."""

import random
import re
from collections import Counter
from itertools import batched

import numpy as np
from pyspark.sql.functions import col

from evenstep.llm.quality import (
    RULES,
    TOO_SHORT,
    FilterCascade,
    QualityRule,
    order_rules,
)
from evenstep.llm.queries import quality_rules
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    generate_mixed_texts,
    generate_prose,
    table,
)


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_python_reference(spark, folder_of):
    texts = [*generate_mixed_texts(), "a|b <c> ### 5% & $ *"]
    rows = collect_sorted_by_id(
        quality_rules(spark, folder_of(documents=documents(spark, texts)))
    )
    assert [tuple(row[1:7]) for row in rows] == [
        reference_metrics(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    # Synthetic low-quality texts with one defect each, keyed by the rule that rejects them.
    words = generate_prose(random.Random(0), 60).split()
    texts_by_rule = {
        None: " ".join(words),
        "too_short": None,
        "repetitive": " ".join(words[:20] * 3),
        "short_words": " ".join("abcdefghijklmnop"),
        "long_words": " ".join(word * 9 for word in words),
        "symbols": "### ".join(words),
        "capitals": " ".join(words).upper(),
        "digits": " ".join(str(1_000 + number) for number in range(30)),
        "duplicate_lines": "".join(
            f"menu\nhome\n{a} {b}\n" for a, b in batched(words, 2)
        ),
    }
    input_df = documents(spark, list(texts_by_rule.values()))
    for rules in (RULES, RULES[::-1]):
        results = collect_sorted_by_id(
            input_df.select("doc_id", FilterCascade(rules).judge(col("text")))
        )
        assert [result.rejected_by for _, result in results] == list(texts_by_rule)


def test_orders_rules_by_marginal_rejections_per_second():
    rejected = np.array([[1, 1, 0, 0]] * 6 + [[1, 0, 0, 0]] + [[0, 0, 1, 0]] * 3, bool)
    assert order_rules(rejected, np.array([2.0, 1.0, 2.0, 0.1])) == [1, 2, 0, 3]


def test_tuning_puts_selective_rule_first_and_cascade_short_circuits(spark):
    probe_rule = QualityRule(
        "sees_short",
        lambda metrics: np.full(len(metrics.texts), (metrics["n_words"] < 10).any()),
    )
    noop_rule = QualityRule("idle", lambda metrics: metrics["n_repeat_words"] < 0)
    rows = [(None, generate_prose(random.Random(0), 40))] * 3 + [
        (1, "short"),
        (1, None),
    ]
    input_df = table(spark, "doc_id bigint, text string", rows).coalesce(1)
    assert FilterCascade([noop_rule, TOO_SHORT]).tuned(input_df).rules == [
        TOO_SHORT,
        noop_rule,
    ]
    filtered_df = FilterCascade([TOO_SHORT, probe_rule]).filter(input_df)
    assert (filtered_df.count(), filtered_df.columns) == (3, input_df.columns)


def test_filter_results_match_quality_labels(spark, sample_dir, sample):
    rows_by_id = {row.doc_id: row for row in quality_rules(spark, sample_dir).collect()}
    labeled = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in sample("labels")
    ]
    assert (
        np.mean(
            [row.kept for row, is_good in labeled if is_good and not row.base_failed]
        )
        > 0.98
    )
    assert np.mean([row.kept for row, is_good in labeled if not is_good]) < 0.05


def test_empty_input_returns_no_rows(spark, folder_of):
    assert (
        quality_rules(spark, folder_of(documents=documents(spark, []))).collect() == []
    )
