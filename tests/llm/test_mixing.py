"""Check mixture targets against iterative reallocation, and thresholds against a full sort."""

import random
from collections import Counter
from itertools import accumulate, cycle, product

import pytest

from evenstep.llm.mixing import DataMixture, named_weights, cyclic_weights
from evenstep.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, collect_sorted_by_id, table

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def generate_documents():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "a", "B", "é", "😀", "￿", "", None], [30, *range(1, 8)], k=900
    )
    texts = (
        EDGE_CASE_TEXTS
        + ["w " * 20_000]
        + ["w\n" * rng.randint(1, 300) for _ in range(891)]
    )
    return [*zip(range(900), sources, texts), (900, "wordless", None)]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def test_source_mix_meets_targets_within_half_a_document(spark, folder_of):
    rows = generate_documents()
    result_df = source_mix(
        spark, folder_of(documents=table(spark, DOCUMENTS_SCHEMA, rows))
    )
    rows_by_source = {}
    for actual, (_, source, text) in zip(
        collect_sorted_by_id(result_df), rows, strict=True
    ):
        assert actual["size"] == len(WORD_PATTERN.findall(text or ""))
        assert actual.taken in (0, actual["size"], 2 * actual["size"])
        rows_by_source.setdefault(source, []).append(actual)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = rows_by_source[source]
        assert all(row[2:4] == (sizes[source], pytest.approx(target)) for row in group)
        max_size = max(row["size"] for row in group)
        assert abs(sum(row.taken for row in group) - target) <= max_size / 2 + 1
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("budget", [0.3, 0.7])
def test_threshold_sampling_matches_sort_based_sampling(spark, budget):
    columns = "id doc_id", "'s' source", "repeat('w ', 1 + id % 7) text"
    input_df = spark.range(6_000).selectExpr(*columns)
    mix = DataMixture.plan(input_df, cyclic_weights(1), budget)
    ordered = mix.sizes.orderBy("draw").collect()
    totals = [0, *accumulate(row["size"] for row in ordered)]
    cutoff = min(
        range(len(totals)), key=lambda i: abs(totals[i] - round(budget * totals[-1]))
    )
    assert {row.doc_id for row in mix.rows().collect()} == {
        row.doc_id for row in ordered[:cutoff]
    }


def test_smaller_budget_selects_subset_of_larger_budget(spark):
    input_df = table(spark, DOCUMENTS_SCHEMA, generate_documents())
    small_budget_ids, large_budget_ids = (
        {
            row.doc_id
            for row in DataMixture.plan(input_df, cyclic_weights(1), budget)
            .rows()
            .collect()
        }
        for budget in (0.1, 0.2)
    )
    assert small_budget_ids < large_budget_ids


def test_corrections_reduce_target_error_from_long_documents(spark):
    sources = "abcdefghijkl"
    sizes = [1_000] * 4 + [1 + i % 40 for i in range(150)]
    specs = enumerate(product(sources, sizes))
    rows = [(i, source, "w " * size) for i, (source, size) in specs] + [
        (-1, "lone", "w " * 5_000)
    ]
    input_df = table(spark, DOCUMENTS_SCHEMA, rows)

    def compute_relative_errors(max_corrections):
        mix = DataMixture.plan(
            input_df, cyclic_weights(1), 0.5, most_corrections=max_corrections
        )
        allocations = mix.accounts().collect()
        mixed = mix.rows().collect()
        word_counts = Counter()
        assert {row.doc_id for row in mixed} == {
            row.doc_id for row in allocations if row.copies
        }
        for row in mixed:
            word_counts[row.source] += len(row.text) // 2
        return [
            word_counts[source] / allocations[0].target - 1
            for source in [*sources, "lone"]
        ]

    (*before, single_doc_before), (*after, single_doc_after) = compute_relative_errors(
        0
    ), compute_relative_errors(3)
    assert min(before) < -0.03 and max(before) > 0.03
    assert max(map(abs, after)) <= 0.01 and single_doc_after == single_doc_before


def test_mixed_rows_match_allocated_copies(spark, tiny_limits):
    rows = generate_documents()[:200]
    input_df = table(spark, DOCUMENTS_SCHEMA, [*rows, rows[50], (None, "a", "no id")])
    mix = DataMixture.plan(
        input_df,
        named_weights({"a": 5, "hot": 0.5, "B": 0}, others=1),
        1.2,
        most_epochs=3,
    )
    mixed, copies = mix.rows().collect(), Counter()
    for row in mix.accounts().collect():
        copies[row.doc_id] += row.copies
    assert mix.rows().columns == [*input_df.columns, "epoch"]
    assert Counter(row.doc_id for row in mixed) == copies and copies[None] == 3
    assert "B" not in {row.source for row in mixed}


def test_empty_input_returns_empty_mixture(spark):
    mix = DataMixture.plan(table(spark, DOCUMENTS_SCHEMA, []), cyclic_weights(1))
    assert mix.accounts().collect() == mix.rows().collect() == []
