"""Map source tables to the breakpoint schema by column name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType, TimestampType

from evenstep.functions.epoch import ntz_to_utc
from evenstep.functions.values import is_finite

ACCEPTED_VERDICTS = ("point", "no_observation")


@dataclass(frozen=True)
class Binding:
    """Source column names for the series key, value and event time.

    Timestamps without a time zone are interpreted as UTC.
    """

    id: str
    data: str
    event_time: str

    def breakpoints(self, df: DataFrame) -> DataFrame:
        """Map a batch or streaming DataFrame to breakpoints without losing value precision.

        Rows with a null key or event time are dropped.
        """
        is_float = (self.data, "float") in df.dtypes
        mapped = df.select(self._columns(df, "float" if is_float else "double"))
        return mapped.filter(col("id").isNotNull() & col("event_time").isNotNull())

    def validate(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast all rows to the stored breakpoint types and add a validation status, ``verdict``."""
        status = (
            when(col("id").isNull(), "no_id")
            .when(col("event_time").isNull(), "no_time")
            .when(col("data").isNull(), "no_observation")
            .when(~is_finite("data"), "not_finite")
            .otherwise("point")
        )
        passthrough = [_quoted_column(df, name) for name in extra_cols]
        return df.select(*passthrough, *self._columns(df, "float")).withColumn(
            "verdict", status
        )

    def _columns(self, df: DataFrame, data_type: str) -> list[Column]:
        time_col = _quoted_column(df, self.event_time)
        time_type = df.schema[self.event_time].dataType
        if isinstance(time_type, TimestampNTZType):
            time_col = ntz_to_utc(time_col)
        elif not isinstance(time_type, TimestampType):
            raise ValueError(
                f"{self.event_time} is {time_type.simpleString()}, not a timestamp"
            )
        return [
            _quoted_column(df, self.id).cast("string").alias("id"),
            _quoted_column(df, self.data).cast(data_type).alias("data"),
            time_col.alias("event_time"),
        ]


def _quoted_column(df: DataFrame, name: str) -> Column:
    """Return the column with this exact name, quoted so dots are not parsed as field access."""
    if name not in df.columns:
        raise ValueError(f"the table lacks the column {name!r}; it has {df.columns}")
    return col("`" + name.replace("`", "``") + "`")
