"""Sort keys for selecting one point per window with ``max_by`` and ``min_by``.

A struct of time and value is the simplest key, but it forces a sort aggregate. A 32-bit reading
and its time offset within a span of just under nine minutes can be packed into one ``bigint``,
which allows a hash aggregate. Struct keys and packed keys produce exactly the same ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, pmod, signum, struct
from pyspark.sql.types import FloatType

_OFFSETS = 2**29
_RANKS = 2**34
_LONGEST_PACKED_MS = _OFFSETS // 1000


def float_rank(value: Column) -> Column:
    """Map a finite 32-bit float to an integer between -2**33 and 2**33, preserving strict order.

    The smallest positive float is 2**-149, and adjacent floats differ by a factor of about
    1 + 2**-24 or more, so their scaled logarithms always differ by more than one.
    """
    return (signum(value) * log1p(F.abs(value) * 2.0**149) * 2.0**25).cast("bigint")


class PointOrder:
    """Sort keys for ``points`` in one ``size_ms`` window, also valid across a whole ``span_ms``."""

    def __init__(self, points: DataFrame, size_ms: int = _LONGEST_PACKED_MS) -> None:
        self.span_ms = max(size_ms, _LONGEST_PACKED_MS - _LONGEST_PACKED_MS % size_ms)
        is_float32 = isinstance(points.schema["value"].dataType, FloatType)
        self._packs = is_float32 and size_ms <= _LONGEST_PACKED_MS

    def by_time(self, descending: bool = False) -> Column:
        """Return a key that sorts by time, breaking ties by value."""
        sign = -1 if descending else 1
        if not self._packs:
            return struct(col("time_us") * sign, "value")
        return self._offset() * (sign * _RANKS) + float_rank(col("value"))

    def by_value(self, descending: bool = False) -> Column:
        """Return a key that sorts by value, breaking ties by time."""
        value = -col("value") if descending else col("value")
        if not self._packs:
            return struct(value, "time_us")
        return float_rank(value) * _OFFSETS + self._offset()

    def _offset(self) -> Column:
        return pmod("time_us", self.span_ms * 1000)
