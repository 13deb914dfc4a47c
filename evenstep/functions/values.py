"""Predicates and numeric expressions for readings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from evenstep.settings import CYCLE_MS, OUTAGE_MS


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity.
    return F.abs(value) < math.inf


def in_outage(
    micros: Column | str, cycle_ms: int = CYCLE_MS, outage_ms: int = OUTAGE_MS
) -> Column:
    """Return whether ``micros`` falls in the first ``outage_ms`` of an epoch-aligned cycle."""
    return pmod(micros, cycle_ms * 1000) < outage_ms * 1000


def hash_coin_flip(*keys: Column | str) -> Column:
    """Return true for a deterministic, pseudo-random half of the keys."""
    return xxhash64(*keys) >= 0


def mean_with_carry(total: Column, count: Column, carry: Column) -> Column:
    """Return the unweighted mean of a window's points and its carry-forward value, if any.

    An empty window has a null ``total`` and is forward-filled with ``carry``.
    """
    return coalesce((total + carry) / (count + 1), total / count, carry)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))
