"""Command-line interface. Each command is a thin wrapper around a job."""

from __future__ import annotations

import inspect
import math
import signal
import sys
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from textwrap import indent
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evenstep import schemas
from evenstep.jobs import maintenance, migration
from evenstep.jobs.drawing import render_chart
from evenstep.jobs.inspection import inspect_series
from evenstep.jobs.processor import Processor
from evenstep.jobs.system import run_system
from evenstep.jobs.writer import start_writer
from evenstep.operators.binding import Binding
from evenstep.operators.incremental import nest_state
from evenstep.plans import analysis, resampling, series, streams, upkeep
from evenstep.quality.windows import QualityError, require_sane
from evenstep.session import build_session
from evenstep.settings import SILENCE_MS, WATERMARK_DELAY_MS, WINDOW_MS
from evenstep.sources.commits import AppendTable, VersionedTable
from evenstep.sources.files import FileSystem, work_scope
from evenstep.sources.tables import (
    Scan,
    read_with_stored_schema,
    read_tick_stream,
    open_table,
    read_table,
    stream_table,
    write_table,
)
from evenstep.streaming.changes import start_change_filter
from evenstep.streaming.checkpoints import read_checkpoint_state
from evenstep.streaming.destination import (
    BatchHandler,
    Destination,
    running,
    wait_until,
)
from evenstep.streaming.latest import LatestValues
from evenstep.streaming.layout import Outlook
from evenstep.streaming.monitor import QualityMonitor
from evenstep.streaming.policy import Policy
from evenstep.streaming.routing import Router
from evenstep.streaming.silence import start_silence_alerts

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status, which is 1 if a data quality check fails."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with work_scope(spark):
            args.run(spark, args)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``evenstep.plans``, keyed by name."""
    return {
        name: query
        for module in (resampling, series, upkeep, analysis, streams)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _write(spark: SparkSession, args: Namespace) -> None:
    """Append a tick feed to a breakpoint table until stopped."""
    _run_until_stopped(
        start_writer(_stream_ticks(spark, args), _destination(args, args.breakpoints))
    )


def _process(spark: SparkSession, args: Namespace) -> None:
    """Resample a breakpoint stream into a window table until stopped."""
    policy = Policy(
        size_ms=args.window_ms,
        delay_ms=args.delay_ms,
        strict=args.strict,
        max_idle_ms=args.max_idle_ms,
        wall_clock_timeout_ms=args.timeout_ms,
    )
    destination = _destination(args, args.windows)
    saved_state = _read_saved_state(spark, args)
    processor = Processor(
        destination,
        policy,
        _build_workload_estimate(args),
        saved_state,
        args.camel_case,
    )
    _run_until_stopped(processor.start(_stream_breakpoints(spark, args), "info"))


def _system(spark: SparkSession, args: Namespace) -> None:
    """Run the writer and processor concurrently until stopped, then validate the window table."""
    breakpoints, windows = (
        Destination.beside(table_path, live=True, table_format=args.format)
        for table_path in (args.breakpoints, args.windows)
    )
    policy = Policy(args.window_ms, args.delay_ms, strict=False)
    ticks = _stream_ticks(spark, args)
    with _trap_stop_signals() as stop_event, run_system(
        ticks, breakpoints, windows, policy
    ) as system:
        queries = (system.writer, system.processor)
        deadline = time.monotonic() + args.seconds
        wait_until(
            lambda: stop_event.is_set() or time.monotonic() >= deadline, *queries
        )
        if args.ticks:
            system.catch_up()
    _check(spark, args)


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Resample a stream and append per-series aggregates for each completed minute."""
    policy = Policy(args.window_ms, args.delay_ms)
    processor = Processor(
        _destination(args, args.into), policy, _build_workload_estimate(args)
    )
    _run_until_stopped(processor.start_minute_rollup(_stream_breakpoints(spark, args)))


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert whenever a series in a stream stops reporting."""
    stream = _stream_breakpoints(spark, args)
    destination = _destination(args, args.into)
    workload = _build_workload_estimate(args)
    _run_until_stopped(
        start_silence_alerts(
            stream, destination, args.silence_ms, args.delay_ms, workload
        )
    )


def _route(spark: SparkSession, args: Namespace) -> None:
    """Split a stream into clean and quarantine tables, recording counts per batch."""
    _handle(
        args,
        _stream_breakpoints(spark, args),
        Router(spark, args.into, args.delay_ms, args.format),
    )


def _latest(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest value of each series from a stream into a table."""
    _handle(
        args,
        _stream_breakpoints(spark, args),
        LatestValues(spark, args.into, args.format),
    )


def _current(spark: SparkSession, args: Namespace) -> None:
    """Report each series' current value from the table maintained by the 'latest' command."""
    _write_or_show(args, LatestValues(spark, args.source, args.format).table.read())


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Filter a stream to the readings that change their series' value."""
    stream = _stream_breakpoints(spark, args)
    destination = _destination(args, args.into)
    _run_until_stopped(
        start_change_filter(
            stream, destination, args.delay_ms, _build_workload_estimate(args)
        )
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run continuous quality checks on a window table, recording a result per minute."""
    monitor = QualityMonitor(spark, _destination(args, args.into))
    _run_until_stopped(
        monitor.start(_windows(spark, args, stream_table), Outlook(args.series))
    )


def _verdicts(spark: SparkSession, args: Namespace) -> None:
    """Report per-minute check results from the table maintained by the 'monitor' command."""
    destination = Destination.beside(args.source, table_format=args.format)
    _write_or_show(args, QualityMonitor(spark, destination).report())


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Preview the breakpoint and window tables and write the chart data for one series."""
    chart_df = inspect_series(
        _read_breakpoints(spark, args), _windows(spark, args), args.id, args.chart
    )
    if args.html:
        FileSystem(spark, args.html).write_text(
            args.html, render_chart(chart_df, args.id)
        )


def _state(spark: SparkSession, args: Namespace) -> None:
    """Report the checkpointed per-series state of the processor that writes a window table."""
    _write_or_show(
        args, read_checkpoint_state(spark, Destination.beside(args.windows).checkpoint)
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Fail if a window table contains NaNs, nulls or duplicate windows."""
    require_sane(_windows(spark, args))
    print("the window table passed its checks")


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a window table by batch resampling, keeping any existing table as a backup."""
    breakpoints = _read_breakpoints(spark, args)
    maintenance.rebuild(
        breakpoints, args.windows, args.window_ms, args.format, args.camel_case
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair a corrupted window table whose source readings are no longer available."""
    maintenance.repair(_windows(spark, args), args.into, args.quarantine, args.format)


def _increment(spark: SparkSession, args: Namespace) -> None:
    """Resample one numbered batch incrementally, resuming from the previous batch's state."""
    maintenance.run_increment(
        _read_breakpoints(spark, args),
        args.number,
        _open_state_table(spark, args.state, args.format),
        AppendTable(spark, args.windows, schemas.WINDOWS, args.format),
        args.window_ms,
        args.delay_ms,
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import an external table into the breakpoint schema and quarantine invalid rows."""
    source_df = spark.read.load(args.source, format=args.source_format or args.format)
    binding = Binding(*args.columns or ("id", "data", "event_time"))
    paths = args.breakpoints, args.quarantine
    maintenance.import_table(source_df, binding, *paths, table_format=args.format)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stream's small files into a separate sorted table partitioned by day."""
    source_df = read_with_stored_schema(spark, args.source, args.format)
    maintenance.compact(source_df, args.time, args.into, args.format)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Remove breakpoints older than a cutoff, retaining each series' carry-forward value."""
    cutoff = args.before if args.before.tzinfo else args.before.replace(tzinfo=UTC)
    breakpoints = read_with_stored_schema(spark, args.breakpoints, args.format)
    maintenance.expire(
        breakpoints, args.breakpoints, round(cutoff.timestamp() * 1000), args.format
    )


def _takeover(spark: SparkSession, args: Namespace) -> None:
    """Backfill another deployment's window table from its breakpoints without adding duplicates."""
    paths = args.breakpoints, args.windows
    migration.backfill_missing_windows(
        spark, *paths, args.window_ms, args.delay_ms, args.format
    )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy the breakpoint, window and state tables to a directory in the given format."""
    paths = {
        "breakpoints": args.breakpoints,
        "stored_windows": args.windows,
        "saved_state": args.state,
    }
    source_format = args.source_format or "parquet"
    tables = {
        name: read_with_stored_schema(spark, path, source_format)
        for name, path in paths.items()
    }
    migration.migrate(tables, args.into, args.format)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a data directory."""
    _write_or_show(args, get_builtin_queries()[args.name](spark, args.data))


def _read_breakpoints(
    spark: SparkSession, args: Namespace, scan: Scan = read_table
) -> DataFrame:
    if not args.columns:
        return open_table(
            spark, args.breakpoints, schemas.BREAKPOINTS, args.format, scan
        )
    source_schema = spark.read.load(args.breakpoints, format=args.format).schema.toDDL()
    return Binding(*args.columns).breakpoints(
        scan(spark, args.breakpoints, source_schema, args.format)
    )


def _stream_breakpoints(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_breakpoints(spark, args, stream_table)


def _windows(
    spark: SparkSession, args: Namespace, scan: Scan = read_table
) -> DataFrame:
    return open_table(spark, args.windows, schemas.WINDOWS, args.format, scan)


def _read_saved_state(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if not args.saved_state:
        return None
    entries = FileSystem(spark, args.saved_state).names(args.saved_state)
    if any(name.startswith(VersionedTable.label) for name in entries):
        return nest_state(
            _open_state_table(spark, args.saved_state, args.format).read()
        )
    return open_table(spark, args.saved_state, schemas.SAVED_STATE, args.format)


def _open_state_table(
    spark: SparkSession, path: str, table_format: str
) -> VersionedTable:
    """Open the incremental state table, failing on a schema mismatch instead of reading nulls."""
    state_table = VersionedTable(spark, path, schemas.FLAT_STATE, table_format)
    for latest_version in state_table.numbers()[-1:]:
        open_table(
            spark,
            f"{path}/{state_table.label}={latest_version}",
            schemas.FLAT_STATE,
            table_format,
        )
    return state_table


def _stream_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        stream_table(spark, args.ticks, schemas.TICKS)
        if args.ticks
        else read_tick_stream(spark)
    )


def _destination(args: Namespace, table_path: str) -> Destination:
    return Destination.beside(table_path, live=not args.once, table_format=args.format)


def _build_workload_estimate(args: Namespace) -> Outlook:
    return Outlook(args.series, args.batch_rows, hot_share=args.hot_share)


def _handle(args: Namespace, stream: DataFrame, handler: BatchHandler) -> None:
    _run_until_stopped(_destination(args, args.into).each_batch(stream, handler))


def _run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query finishes or fails, or the process receives a stop signal."""
    with _trap_stop_signals() as stop_event, running(query):
        while not (stop_event.is_set() or query.awaitTermination(timeout=1)):
            continue


@contextmanager
def _trap_stop_signals() -> Iterator[Event]:
    """Yield an event that SIGINT and SIGTERM set instead of terminating the process."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _write_or_show(args: Namespace, result: DataFrame) -> None:
    if args.output:
        write_table(result, args.output, table_format=args.format)
    else:
        result.show(truncate=60)


_OPTIONS = {
    "ticks": {
        "help": "Parquet folder of ticks; by default three a second from the clock"
    },
    "once": {
        "action": "store_true",
        "help": "work through the input that is there, then end",
    },
    "window-ms": {"type": int, "default": WINDOW_MS, "help": "length of a window"},
    "delay-ms": {
        "type": int,
        "default": WATERMARK_DELAY_MS,
        "help": "lag of the watermark",
    },
    "silence-ms": {
        "type": int,
        "default": SILENCE_MS,
        "help": "event time that raises an alert",
    },
    "strict": {
        "action": "store_true",
        "help": "emit only closed windows and drop late points",
    },
    "max-idle-ms": {
        "type": int,
        "help": "forget series silent for this much event time",
    },
    "timeout-ms": {
        "type": int,
        "help": "let silent series emit after this much wall-clock time",
    },
    "saved-state": {
        "help": "state table, or that of increment, for a new stream to begin from"
    },
    "series": {"type": int, "help": "expected number of series, to size the state"},
    "hot-share": {
        "type": float,
        "default": 1.0,
        "help": "the largest series' share of the rows",
    },
    "batch-rows": {"type": int, "help": "most rows expected in one micro-batch"},
    "seconds": {"type": float, "default": math.inf, "help": "stop after this long"},
    "id": {"default": "A", "help": "the series to chart"},
    "html": {"help": "new file to draw the chart in"},
    "number": {
        "type": int,
        "required": True,
        "help": "the delivery's number; it must rise",
    },
    "columns": {
        "nargs": 3,
        "metavar": ("ID", "DATA", "TIME"),
        "help": "the input's own names",
    },
    "time": {"default": "window_start", "help": "the table's time column"},
    "camel-case": {
        "action": "store_true",
        "help": "name the columns windowStart and windowSize",
    },
    "source-format": {
        "help": "Spark data source of the input, if it is not that of the output"
    },
    "before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "cutoff, by default UTC",
    },
    "output": {"help": "new table to write the result to, instead of showing it"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="evenstep", description="Resample breakpoint series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, paths: str, options: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, columns=None)
        for path in paths.split():
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.add_argument(
            "--format", default="parquet", help="Spark data source of the tables"
        )
        return subparser

    stateful_options = "once columns delay-ms series batch-rows hot-share"
    add_command("write", _write, "breakpoints", "ticks once")
    add_command(
        "process",
        _process,
        "breakpoints windows",
        f"{stateful_options} window-ms strict max-idle-ms timeout-ms saved-state camel-case",
    )
    add_command(
        "system", _system, "breakpoints windows", "ticks seconds window-ms delay-ms"
    )
    add_command("rollup", _rollup, "breakpoints into", f"{stateful_options} window-ms")
    add_command("alerts", _alerts, "breakpoints into", f"{stateful_options} silence-ms")
    add_command("route", _route, "breakpoints into", "once delay-ms")
    add_command("latest", _latest, "breakpoints into", "once columns")
    add_command("current", _current, "source", "output")
    add_command("changes", _changes, "breakpoints into", stateful_options)
    add_command("monitor", _monitor, "windows into", "once series")
    add_command("verdicts", _verdicts, "source", "output")
    add_command("inspect", _inspect, "breakpoints windows chart", "id html columns")
    add_command("state", _state, "windows", "output")
    add_command("check", _check, "windows")
    add_command(
        "rebuild", _rebuild, "breakpoints windows", "columns window-ms camel-case"
    )
    add_command("repair", _repair, "windows into quarantine")
    add_command(
        "increment",
        _increment,
        "breakpoints windows state",
        "number columns window-ms delay-ms",
    )
    add_command(
        "import", _import, "source breakpoints quarantine", "columns source-format"
    )
    add_command("compact", _compact, "source into", "time")
    add_command("expire", _expire, "breakpoints", "before")
    add_command("takeover", _takeover, "breakpoints windows", "window-ms delay-ms")
    add_command("migrate", _migrate, "breakpoints windows state into", "source-format")
    query_parser = add_command("query", _query, "data", "output")
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="NAME")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n\n".join(
        f"{name}\n{indent(inspect.getdoc(query), '    ')}"
        for name, query in get_builtin_queries().items()
    )
    return parser
