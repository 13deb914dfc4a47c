"""Batch operators that take and return DataFrames.

Most operate on *points*: the ``(id, time_us, value)`` rows that ``points.to_points`` produces from
a breakpoint table. Columns ending in ``_us`` and ``_ms`` hold epoch microseconds and milliseconds.
A point's value keeps its stored type (float or double); all arithmetic uses double precision.
"""
