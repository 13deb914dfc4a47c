"""Writer job: ingest a tick feed into the breakpoint table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenstep.operators.points import ticks_to_breakpoints
from evenstep.sources.tables import print_schema
from evenstep.streaming.destination import Destination


def start_writer(ticks: DataFrame, destination: Destination) -> StreamingQuery:
    """Append one breakpoint per tick, exactly once. Stateless, so no tick is dropped as late."""
    breakpoints = ticks_to_breakpoints(ticks)
    print_schema("the writer's output", breakpoints)
    return destination.append(breakpoints)
