"""Check text queries that have a SQL equivalent against DuckDB on the generated tables."""

import pytest

from evenstep.llm import queries, queries_sql
from tests.support import assert_results_equal, run_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["jaccard_join", "benchmark_overlap"])
def test_query_matches_reference_sql(spark, data_root, name, tables):
    data_dir = data_root / tables
    if tables == "odd" and not data_dir.exists():
        pytest.skip("the test data has no tables with nulls and repeated keys")
    expected = run_sql(getattr(queries_sql, name.upper()), data_dir)
    assert_results_equal(getattr(queries, name)(spark, str(data_dir)), expected)
