"""Readers for the standard tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from evenstep import schemas
from evenstep.operators.points import to_points
from evenstep.sources.tables import read_table


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each standard table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def breakpoints(self) -> DataFrame:
        return self._read("breakpoints", schemas.RECORDED_BREAKPOINTS)

    def points(self) -> DataFrame:
        return to_points(self.breakpoints())

    def ticks(self) -> DataFrame:
        return self._read("ticks", schemas.TICKS)

    def stored_windows(self) -> DataFrame:
        return self._read("stored_windows", schemas.LABELLED_WINDOWS)

    def saved_state(self) -> DataFrame:
        return self._read("saved_state", schemas.SAVED_STATE)

    def range_requests(self) -> DataFrame:
        return self._read("range_requests", schemas.RANGE_REQUESTS)

    def events(self) -> DataFrame:
        """Read the events table. It is external, so its schema is inferred rather than declared."""
        return self.spark.read.parquet(f"{self.path}/events.parquet")

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, f"{self.path}/{name}.parquet", schema)
