"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators read only the columns they require,
so inputs may have extra columns. ``queries`` applies each operator to a standard data directory.
"""
