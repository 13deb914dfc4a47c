"""Schemas of the tables that the jobs read and write."""

BREAKPOINTS = "id string, data float, event_time timestamp"

# Breakpoints with each row's ingestion time and batch number.
RECORDED_BREAKPOINTS = f"{BREAKPOINTS}, ingest_time timestamp, batch_no bigint"

WINDOWS = "id string, value double, window_start timestamp, window_size bigint"

# Windows labelled with the call that emitted them.
LABELLED_WINDOWS = f"{WINDOWS}, info string"

TICKS = "counter bigint, tick_time timestamp"

READING = "struct<event_time: timestamp, value: double>"

SAVED_STATE = (
    f"id string, data_buffer array<{READING}>, last_before {READING}, "
    "next_start bigint, call_id int"
)

# Flattened SAVED_STATE: one row per buffered reading, plus one per series for its carried-forward
# reading (null if there is none).
FLAT_STATE = (
    "id string, next_start bigint, call_id int, event_time timestamp, value double"
)

RANGE_REQUESTS = (
    "request_id bigint, id string, start_ms bigint, end_ms bigint, window_size bigint"
)
