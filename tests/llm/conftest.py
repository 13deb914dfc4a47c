"""Data directory fixtures for the text operator queries."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as dicts, sorted by its first column."""

    def read_rows(table_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    return read_rows


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes DataFrames, keyed by table name, to a data directory."""

    def write_tables(**tables):
        for table_name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return str(tmp_path)

    return write_tables
