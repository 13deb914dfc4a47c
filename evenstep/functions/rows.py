"""Generators that turn one row into a fixed number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def stack_rows(names: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """One output row with the columns ``names`` for each tuple of columns and plain constants."""
    rows = list(rows)
    cells = (lit(cell) for row in rows for cell in row)
    return stack(lit(len(rows)), *cells).alias(*names)
