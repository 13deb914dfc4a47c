"""End-to-end pipeline: a writer and a processor connected only by the breakpoint table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenstep import schemas
from evenstep.jobs.processor import Processor
from evenstep.jobs.writer import start_writer
from evenstep.settings import WRITER_SERIES
from evenstep.sources.files import FileSystem
from evenstep.streaming.destination import Destination, running, wait_until
from evenstep.streaming.layout import Outlook
from evenstep.streaming.policy import Policy


@dataclass(frozen=True)
class StreamingPipeline:
    """The running writer and processor queries."""

    writer: StreamingQuery
    processor: StreamingQuery

    def catch_up(self) -> None:
        """Block until both queries have processed all available ticks."""
        self.writer.processAllAvailable()
        self.processor.processAllAvailable()


@contextmanager
def run_system(
    ticks: DataFrame,
    breakpoints: Destination,
    windows: Destination,
    policy: Policy,
    outlook: Outlook = Outlook(series=len(WRITER_SERIES)),
) -> Iterator[StreamingPipeline]:
    """Run both streaming queries for the duration of a ``with`` block.

    The processor starts only once the writer has created the breakpoint table.
    """
    if not (breakpoints.live and windows.live):
        raise ValueError("streams that run side by side need live destinations")
    if breakpoints.checkpoint == windows.checkpoint:
        raise ValueError("each stream needs a checkpoint of its own")
    spark = ticks.sparkSession
    fs = FileSystem(spark, breakpoints.table)
    processor = Processor(windows, policy, outlook)
    with running(start_writer(ticks, breakpoints)) as writer_query:
        wait_until(lambda: fs.exists(breakpoints.table), writer_query)
        breakpoint_stream = breakpoints.follow(spark, schemas.BREAKPOINTS)
        with running(processor.start(breakpoint_stream, "info")) as processor_query:
            yield StreamingPipeline(writer_query, processor_query)
