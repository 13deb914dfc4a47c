"""DuckDB reference SQL for the queries in ``resampling``."""

from evenstep.plans.shared_sql import (
    FROM_SAVED_BOUNDARY,
    INSTANTS,
    MINUTE,
    POINTS,
    RESAMPLED,
    SAVED_POINTS,
    SECOND,
    floor,
    window_columns,
    windows,
)


def _event_windows_sql(key_col: str, size: int) -> str:
    return f"""
WITH points AS (
    SELECT {key_col}::VARCHAR AS id, epoch_us(ts) AS t, value AS v
    FROM events WHERE {key_col} IS NOT NULL AND ts IS NOT NULL AND isfinite(value)),
{windows(size=size)}
SELECT {window_columns(size)} FROM windows"""


RESAMPLE = f"WITH {RESAMPLED} SELECT {window_columns()} FROM windows"

_BACKFILL = windows(
    first="epoch_us(TIMESTAMP '2025-03-14 23:58:00')",
    last="epoch_us(TIMESTAMP '2025-03-15 00:03:00')",
)

RESAMPLE_RANGE = f"WITH {POINTS}, {_BACKFILL} SELECT {window_columns()} FROM windows"

RESAMPLE_REQUESTS = f"""
WITH {INSTANTS},
wanted AS (
    SELECT request_id, id, window_size,
           1000 * unnest(generate_series(-{floor('-start_ms', 'window_size')}, end_ms,
                                         window_size)) AS w
    FROM range_requests WHERE window_size > 0 AND start_ms <= end_ms),
own AS (
    SELECT id, window_size, {floor('t', 'window_size * 1000')} AS w, count(*) AS n, sum(v) AS total
    FROM points JOIN (SELECT DISTINCT id, window_size FROM wanted) USING (id) GROUP BY ALL)
SELECT r.request_id, r.id,
       (coalesce(total, 0) + coalesce(c.v, 0)) / (coalesce(n, 0) + (c.v IS NOT NULL)::INT) AS value,
       make_timestamp(r.w) AS window_start, r.window_size
FROM wanted r
LEFT JOIN own o ON r.id = o.id AND r.window_size = o.window_size AND r.w = o.w
ASOF LEFT JOIN instants c ON r.id = c.id AND r.w > c.t
WHERE n IS NOT NULL OR c.v IS NOT NULL"""

RESAMPLE_BY_USER = _event_windows_sql("user_id", 60 * MINUTE)

RESAMPLE_LONG_SERIES = _event_windows_sql("event_type", MINUTE)

RESAMPLE_TIME_WEIGHTED = f"""
WITH {INSTANTS},
holds AS (
    SELECT *, coalesce(lead(t) OVER (PARTITION BY id ORDER BY t),
                       {floor('max(t) OVER ()')} + {SECOND}) AS until
    FROM instants),
spread AS (SELECT *, unnest(range({floor('t')}, until, {SECOND})) AS w FROM holds),
pieces AS (SELECT id, w, v, least(until, w + {SECOND}) - greatest(t, w) AS held FROM spread)
SELECT id, make_timestamp(w) AS window_start, sum(v * held) / sum(held) AS value,
       min(v) AS min_value, max(v) AS max_value, sum(held)::BIGINT AS covered_us
FROM pieces GROUP BY id, w"""

RESAMPLE_MULTI_RESOLUTION = f"""
WITH {RESAMPLED}, {windows(name="tens", size=10 * SECOND)}, {windows(name="minutes", size=MINUTE)}
SELECT {window_columns()} FROM windows
UNION ALL SELECT {window_columns(10 * SECOND)} FROM tens
UNION ALL SELECT {window_columns(MINUTE)} FROM minutes"""

FFILL = f"""
WITH {INSTANTS},
grid AS (
    SELECT id, unnest(generate_series((SELECT {floor('min(t)')} FROM points),
                                      (SELECT max(t) FROM points), {SECOND})) AS w
    FROM (SELECT DISTINCT id FROM points))
SELECT g.id, make_timestamp(w) AS window_start, make_timestamp(c.t) AS carried_time,
       c.v AS carried_value, l.v AS closing_value
FROM grid g
ASOF LEFT JOIN instants c ON g.id = c.id AND g.w > c.t
ASOF LEFT JOIN instants l ON g.id = l.id AND g.w + {SECOND} > l.t"""

WINDOW_MEMBERS = f"""
WITH {RESAMPLED}
SELECT id, make_timestamp({floor('t')}) AS window_start, make_timestamp(t) AS point_time,
       v AS point_value, false AS carried
FROM points
UNION ALL
SELECT id, make_timestamp(w), make_timestamp(carry_t), carry_v, true
FROM windows WHERE carry_t IS NOT NULL"""

BUCKET_AGG = f"""
WITH {POINTS}
SELECT id, make_timestamp({floor('t')}) AS window_start, count(*) AS point_count, sum(v) AS total,
       make_timestamp(max(t)) AS latest_time, last(v ORDER BY t, v) AS latest_value
FROM points GROUP BY ALL"""

RANGE_GRID = """
SELECT request_id, (grid_ms - start_ms) // window_size AS step_no, grid_ms,
       make_timestamp(grid_ms * 1000) AS grid_time
FROM (SELECT *, unnest(range(start_ms, end_ms, window_size)) AS grid_ms
      FROM range_requests WHERE window_size > 0)"""

SERIES_GRID = (
    f"WITH {RESAMPLED} SELECT id, make_timestamp(w) AS window_start FROM windows"
)

POINTS_UNION_GRID = f"""
WITH {RESAMPLED}
SELECT id, make_timestamp({floor('t')}) AS window_start, make_timestamp(t) AS point_time,
       v AS value, false AS placeholder
FROM points
UNION ALL SELECT id, make_timestamp(w), make_timestamp(w), NULL, true FROM windows"""

VALUE_AS_OF = f"""
WITH {INSTANTS}
SELECT request_id, r.id, make_timestamp(start_ms * 1000) AS as_of,
       make_timestamp(max(t)) AS point_time, arg_max(v, t) AS value
FROM range_requests r LEFT JOIN instants i ON r.id = i.id AND i.t <= r.start_ms * 1000
GROUP BY ALL"""

_WITH_SAVED_POINTS = f"""{POINTS}, {SAVED_POINTS},
merged AS (SELECT id, t, v FROM points UNION ALL SELECT id, t, v FROM saved_points)"""

INCREMENTAL_RESAMPLE = f"""
WITH {_WITH_SAVED_POINTS}, {windows("merged", last=f"SELECT max(t) - {MINUTE} FROM merged")}
SELECT {window_columns()} {FROM_SAVED_BOUNDARY}"""

ADVANCE_STATE = f"""
WITH {_WITH_SAVED_POINTS},
series AS (
    SELECT id, coalesce(call_id + 1, 0) AS call_id,
           greatest(next_start, (SELECT {floor(f'max(t) - {MINUTE}')} // 1000 + 1000 FROM merged))
               AS next_start
    FROM saved_state FULL JOIN (SELECT DISTINCT id FROM merged) USING (id))
SELECT id, next_start,
       make_timestamp(max(t) FILTER (t < next_start * 1000)) AS carry_time,
       last(v ORDER BY t, v) FILTER (t < next_start * 1000) AS carry_value,
       count(*) FILTER (t >= next_start * 1000) AS buffered,
       max(v) FILTER (t >= next_start * 1000) AS buffered_max,
       call_id
FROM series LEFT JOIN merged USING (id) GROUP BY id, next_start, call_id"""
