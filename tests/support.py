"""Helpers for comparing results and discovering queries that have a SQL equivalent."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenstep import settings

TINY_LIMITS = {
    settings.BLOCK_WINDOWS.key: 37,
    settings.SLICE_ROWS.key: 5,
    settings.BROADCAST_BYTES.key: 1,
    settings.SHARD_SERIES.key: 3,
    settings.SHARD_ROWS.key: 100,
    settings.SHARD_CELLS.key: 5,
    settings.MAX_UNMERGED_CHANGES.key: 2,
}

# Map DuckDB's Arrow types for timestamps and strings to the ones Spark uses.
_EQUIVALENT_TYPES = {
    pa.timestamp("us"): pa.timestamp("us", "UTC"),
    pa.large_string(): pa.string(),
}


def get_queries_with_sql(*module_names):
    """Return ``{name: (query, sql)}`` for the queries in the given ``evenstep.plans`` modules."""
    queries = {}
    for module_name in module_names:
        module = import_module(f"evenstep.plans.{module_name}")
        statements = vars(import_module(f"evenstep.plans.{module_name}_sql"))
        for name, query in vars(module).items():
            if (
                getattr(query, "__module__", None) == module.__name__
                and name.upper() in statements
            ):
                queries[name] = (query, statements[name.upper()])
    return queries


def run_sql(sql, data_dir):
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def to_arrow(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.cast(
        pa.schema((f.name, _EQUIVALENT_TYPES.get(f.type, f.type)) for f in table.schema)
    )


def collect_sorted_rows(result):
    """Collect rows in a deterministic order, with timestamps as epoch microseconds."""
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in to_arrow(result).columns
    ]
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def assert_results_equal(actual, expected, atol=1e-9):
    """Assert that two results have the same schema and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = to_arrow(actual), to_arrow(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in double_cols:
            equal = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=atol, equal_nan=True
            )
        elif pa.types.is_floating(actual_col.type):
            equal = np.isclose(actual_col, expected_col, rtol=0, atol=0, equal_nan=True)
        else:
            equal = np.asarray(pc.equal(actual_col, expected_col).fill_null(True))
        mismatches = np.flatnonzero(
            ~equal | np.not_equal(actual_col.is_null(), expected_col.is_null())
        )
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}: {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )
