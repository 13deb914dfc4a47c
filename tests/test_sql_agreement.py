"""Check each built-in query that has a SQL equivalent against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from evenstep.plans import streams, streams_sql
from evenstep.session import configured
from tests.support import (
    TINY_LIMITS,
    assert_results_equal,
    get_queries_with_sql,
    run_sql,
)

QUERIES = get_queries_with_sql(
    "resampling", "series", "upkeep", "analysis", "streams"
) | {
    "processor_job": (
        lambda spark, data_dir: streams.processor_job(spark, data_dir).drop("info"),
        streams_sql.SETTLED_WINDOWS,
    )
}
GENERATED_DATA_QUERIES = QUERIES.keys() - get_queries_with_sql("streams").keys()
CASES = [
    (tables, name)
    for tables in ("awkward", "divided_around_1970", "empty", "generated", "odd")
    for name in QUERIES
    if tables not in ("generated", "odd") or name in GENERATED_DATA_QUERIES
]

# These queries subtract nearly equal numbers, so their error is small only in absolute terms.
ABSOLUTE_TOLERANCE_QUERIES = {
    "rolling_stats",
    "autocorrelation",
    "lagged_correlation",
    "autoregression_fit",
}


@pytest.fixture(scope="module")
def folders(awkward_dir, epoch_dir, empty_dir, data_root):
    return {
        "awkward": awkward_dir,
        "divided_around_1970": epoch_dir,
        "empty": empty_dir,
        "generated": str(data_root / "sf0.001"),
        "odd": str(data_root / "odd"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Queries run concurrently because small jobs mostly wait."""

    def run_query(tables, name):
        session, (query, _) = spark.newSession(), QUERIES[name]
        with configured(session, TINY_LIMITS if tables.startswith("divided") else {}):
            return query(session, folders[tables]).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    if tables == "odd" and not Path(folders[tables]).exists():
        pytest.skip("the test data has no tables with nulls and repeated keys")
    expected = run_sql(QUERIES[name][1], folders[tables])
    assert_results_equal(
        results[tables, name].result(),
        expected,
        1e-6 if name in ABSOLUTE_TOLERANCE_QUERIES else 1e-9,
    )
