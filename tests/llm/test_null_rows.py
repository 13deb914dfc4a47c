"""Test every query and pipeline stage on tables containing only duplicate all-null rows."""

import hashlib

import pytest

import corpus_pipeline
from evenstep.llm import queries
from tests.llm.corpus import table

EMPTY_SHA256 = hashlib.sha256().hexdigest()
EMPTY_SHA1 = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Expected values of the columns that follow the null ID in each query's output.
EXPECTED_RESULTS = {
    "quality_rules": (0, 0, 0, 0, 0, True, False),
    "warc_round_trip": (0, EMPTY_SHA1, "response", None),
    "jaccard_join": (0, None),
    "class_model_scores": (False, 1, 1, 2),
    "benchmark_overlap": (0, 0, 0, EMPTY_SHA256, False),
    "repeated_passages": (0, 0, 0, EMPTY_SHA256),
    "source_mix": (0, 0, 0.0, 0),
    "page_texts": (None, "", 0),
    "language_id": (False, "und", 0.0),
}


@pytest.fixture(scope="module")
def nulls_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        table(spark, schema, [[None] * 5] * 2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "expected"), EXPECTED_RESULTS.items(), ids=EXPECTED_RESULTS
)
def test_query_returns_one_result_per_null_row(spark, nulls_dir, name, expected):
    rows = getattr(queries, name)(spark, nulls_dir).collect()
    assert [row[: 1 + len(expected)] for row in rows] == [(None, *expected)] * 2


def test_only_first_and_last_stages_drop_null_rows(spark, nulls_dir):
    input_df = queries.read(spark, nulls_dir, "documents")
    results = [
        stage(spark, input_df, nulls_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert results == [[], *[input_df.collect()] * 3, []]
