"""DuckDB reference SQL for the queries in ``series``."""

from evenstep.plans.shared_sql import INSTANTS, MINUTE, POINTS, floor, in_outage


def _segment_ctes(label: str) -> str:
    return f"""{INSTANTS},
flagged AS (
    SELECT *, {label} AS label,
           ({label}) IS DISTINCT FROM lag({label}) OVER (PARTITION BY id ORDER BY t) AS opens
    FROM instants),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY t) AS stretch FROM flagged),
stretches AS (
    SELECT id, label, min(t) AS since,
           lead(min(t)) OVER (PARTITION BY id ORDER BY stretch) AS until,
           count(*) AS instants, max(v) AS peak
    FROM numbered GROUP BY id, stretch, label)"""


BIND_INPUT = """
WITH bound AS (
    SELECT event_id, event_type AS id, ts AS event_time,
           coalesce(try_cast(value AS FLOAT), sign(value) * 'inf'::FLOAT) AS data
    FROM events)
SELECT event_id, id, data, data::DOUBLE AS widened, event_time,
       CASE WHEN id IS NULL THEN 'no_id' WHEN event_time IS NULL THEN 'no_time'
            WHEN data IS NULL THEN 'no_observation' WHEN NOT isfinite(data) THEN 'not_finite'
            ELSE 'point' END AS verdict
FROM bound"""

PREP_SERIES = f"""
SELECT if(counter % 2 = 0, 'A', 'B') AS id,
       if(counter - {floor('counter', 4)} >= 2 OR {in_outage('epoch_us(tick_time)')},
          NULL, counter - {floor('counter', 240)})::FLOAT AS data,
       make_timestamp(epoch_us(tick_time)) AS event_time
FROM ticks"""

PERIODIC_GAP_MASK = f"""
SELECT id, if({in_outage('epoch_us(event_time)')}, NULL, data) AS data,
       make_timestamp(epoch_us(event_time)) AS event_time
FROM breakpoints"""

TAG_POINTS = f"""
WITH {POINTS}
SELECT id, v AS value, make_timestamp(t) AS event_time, {floor('t', 1000)} // 1000 AS event_ms,
       {floor('t')} // 1000 AS window_ms, make_timestamp({floor('t')}) AS window_start
FROM points"""

LAST_POINT = f"""
WITH {POINTS}
SELECT id, count(t) AS point_count, make_timestamp(min(t)) AS first_time,
       make_timestamp(max(t)) AS latest_time, last(v ORDER BY t, v) AS latest_value
FROM (SELECT DISTINCT id FROM breakpoints) LEFT JOIN points USING (id) GROUP BY id"""

SORTED_SERIES = """
SELECT id, row_number() OVER (PARTITION BY id ORDER BY event_time, data NULLS FIRST) AS seq_no,
       make_timestamp(epoch_us(event_time)) AS event_time, data
FROM breakpoints"""

PREVIEW_LIMIT = """
WITH both_tables AS (
    SELECT 'breakpoints' AS table_name, id, epoch_us(event_time) AS t, data::DOUBLE AS value
    FROM breakpoints
    UNION ALL SELECT 'stored_windows', id, epoch_us(window_start), value FROM stored_windows)
SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY t, id, value NULLS FIRST) AS seq_no,
       id, make_timestamp(t) AS row_time, value
FROM both_tables QUALIFY seq_no <= 20"""

_STEPS = """
stored AS (
    SELECT id, epoch_us(window_start) AS t, value, window_size, row_number() OVER walk AS n,
           lead(epoch_us(window_start)) OVER walk AS next_t
    FROM stored_windows
    WINDOW walk AS (PARTITION BY id ORDER BY window_start, value NULLS FIRST, window_size)),
steps AS (
    SELECT id, 2 * n - 1 AS seq_no, make_timestamp(t) AS x, value AS y FROM stored
    UNION ALL
    SELECT id, 2 * n, make_timestamp(next_t), value FROM stored WHERE next_t IS NOT NULL)"""

STEP_CURVE = f"WITH {_STEPS} SELECT * FROM steps"

WINDOW_MIDPOINT = """
SELECT id, value, make_timestamp(epoch_us(window_start)) AS window_start, window_size,
       make_timestamp(epoch_us(window_start) + window_size * 500) AS midpoint
FROM stored_windows"""

INSPECT_SERIES_JOB = f"""
WITH {_STEPS}
SELECT 'breakpoint' AS layer, seq_no, event_time AS x, data::DOUBLE AS y
FROM ({SORTED_SERIES}) WHERE id = 'A'
UNION ALL SELECT 'window', n, make_timestamp(t), value FROM stored WHERE id = 'A'
UNION ALL SELECT 'midpoint', n, make_timestamp(t + window_size * 500), value
          FROM stored WHERE id = 'A'
UNION ALL SELECT 'step', seq_no, x, y FROM steps WHERE id = 'A'"""

CHART_DOWNSAMPLE = f"WITH {POINTS} " + " UNION ALL ".join(
    f"""
SELECT id, make_timestamp({floor('t', MINUTE)}) AS minute_start, '{mark}' AS mark,
       make_timestamp(first(t ORDER BY {order})) AS x, first(v ORDER BY {order}) AS y
FROM points GROUP BY ALL"""
    for mark, order in (
        ("first", "t, v"),
        ("last", "t DESC, v DESC"),
        ("low", "v, t"),
        ("high", "v DESC, t"),
    )
)

VALID_INTERVALS = f"""
WITH {_segment_ctes("v")}
SELECT id, make_timestamp(since) AS valid_from, make_timestamp(until) AS valid_to,
       label AS value, instants
FROM stretches"""

THRESHOLD_EPISODES = f"""
WITH {_segment_ctes("v > 120")}
SELECT id, make_timestamp(since) AS start_time, make_timestamp(until) AS end_time,
       coalesce(until, (SELECT max(t) FROM points)) - since AS duration_us, peak
FROM stretches WHERE label"""

TO_BREAKPOINTS = """
SELECT id, make_timestamp(epoch_us(window_start)) AS event_time, value
FROM (SELECT id, window_start, max(value) AS value FROM stored_windows
      WHERE isfinite(value) GROUP BY id, window_start)
QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY id ORDER BY window_start)"""
