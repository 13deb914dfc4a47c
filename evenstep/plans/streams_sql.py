"""DuckDB reference SQL for the output of the ``streams`` queries, run on the recorded tables."""

from evenstep.plans.series_sql import PREP_SERIES
from evenstep.plans.shared_sql import (
    ARRIVALS,
    FINAL_WATERMARK,
    FROM_SAVED_BOUNDARY,
    MINUTE,
    POINTS,
    SAVED_POINTS,
    SECOND,
    floor,
    window_columns,
    windows,
)

_LAST_CLOSED = f"{FINAL_WATERMARK} - {SECOND}"
_STRICT = f"{ARRIVALS}, {windows('kept', last=_LAST_CLOSED)}"
_KEPT_INSTANTS = (
    f"{ARRIVALS}, instants AS (SELECT id, t, max(v) AS v FROM kept GROUP BY ALL)"
)

WRITER_JOB = PREP_SERIES

END_TO_END_JOB = f"""
WITH points AS (
    SELECT id, epoch_us(event_time) AS t, data::DOUBLE AS v
    FROM ({WRITER_JOB}) WHERE data IS NOT NULL),
{windows(last=f"SELECT max(t) - {MINUTE} FROM points")}
SELECT {window_columns()} FROM windows"""

# Output of the lenient processor, excluding ``info``, which depends on when the processor is called.
SETTLED_WINDOWS = f"""
WITH {ARRIVALS},
received AS (
    SELECT id, t, v, b.batch_no, b.watermark, b.next_watermark
    FROM points p JOIN watermarks b ON p.batch_no <= b.batch_no),
own AS (
    SELECT batch_no, id, {floor('t')} AS w, count(*) AS n, sum(v) AS total
    FROM received GROUP BY ALL),
grid AS (
    SELECT batch_no, id,
           unnest(generate_series({floor(f'greatest(min(t), watermark + {SECOND})')},
                                  next_watermark, {SECOND})) AS w
    FROM received GROUP BY batch_no, id, watermark, next_watermark),
settled AS (
    SELECT g.id, g.w,
           (coalesce(total, 0) + coalesce(c.v, 0))
               / (coalesce(n, 0) + (c.v IS NOT NULL)::INT) AS value
    FROM grid g
    LEFT JOIN own o ON g.batch_no = o.batch_no AND g.id = o.id AND g.w = o.w
    ASOF LEFT JOIN (SELECT batch_no, id, t, max(v) AS v FROM received GROUP BY ALL) c
        ON g.batch_no = c.batch_no AND g.id = c.id AND g.w > c.t)
SELECT {window_columns()} FROM settled"""

STREAM_RESAMPLE = (
    f"WITH {_STRICT} SELECT {window_columns()}, n = 0 AS filled FROM windows"
)

STREAM_RESTART = f"""
WITH {_STRICT},
first_half AS (
    SELECT batch_no FROM (SELECT DISTINCT batch_no FROM breakpoints)
    QUALIFY ntile(2) OVER (ORDER BY batch_no) = 1)
SELECT {window_columns()},
       if(w + {SECOND} <= (SELECT max(next_watermark)
                           FROM watermarks JOIN first_half USING (batch_no)), 1, 2) AS run_no
FROM windows"""

STREAM_WARM_START = f"""
WITH {ARRIVALS}, {SAVED_POINTS},
merged AS (SELECT id, t, v FROM kept UNION ALL SELECT id, t, v FROM saved_points),
{windows("merged", last=_LAST_CLOSED)}
SELECT {window_columns()} {FROM_SAVED_BOUNDARY}"""

STREAM_IDLE_EXPIRY = f"""
WITH {_STRICT},
aged AS (SELECT *, coalesce(w - carry_t <= {2 * MINUTE}, false) AS carried FROM windows)
SELECT {window_columns()}
FROM (SELECT id, w, if(carried, value, total / n) AS value FROM aged WHERE carried OR n > 0)"""

STREAM_STATE_AUDIT = f"""
WITH {ARRIVALS}, judged AS (SELECT *, {floor(FINAL_WATERMARK)} + {SECOND} AS edge FROM points)
SELECT id, make_timestamp(edge) AS next_start,
       make_timestamp(max(t) FILTER (t < edge)) AS carry_time,
       last(v ORDER BY t, v) FILTER (t < edge) AS carry_value,
       count(DISTINCT {floor('t')}) FILTER (t >= edge) AS open_windows,
       count(*) FILTER (t >= edge) AS open_points
FROM judged GROUP BY id, edge"""

STREAM_BATCH_RECONCILE = f"""
WITH {_STRICT}, {windows(name="complete", last=_LAST_CLOSED)},
compared AS (
    SELECT id, abs(complete.value - windows.value) AS gap
    FROM complete LEFT JOIN windows USING (id, w))
SELECT id, count(*) AS batch_windows, count(*) - count(gap) AS missing_windows,
       count(*) FILTER (gap > 0.000001) AS changed_windows,
       max(gap) FILTER (gap > 0.000001) AS max_difference
FROM compared GROUP BY id"""

STREAM_MINUTE_ROLLUP = f"""
WITH {_STRICT}
SELECT id, make_timestamp({floor('w', MINUTE)}) AS minute_start, count(*) AS window_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM windows WHERE {floor('w', MINUTE)} + {MINUTE} <= {FINAL_WATERMARK} GROUP BY ALL"""

STREAM_SILENCE_ALERTS = f"""
WITH {_KEPT_INSTANTS}
SELECT id, make_timestamp(t) AS silent_since, make_timestamp(t + {10 * SECOND}) AS alert_time,
       v AS held_value
FROM instants
QUALIFY coalesce(lead(t) OVER (PARTITION BY id ORDER BY t) > t + {10 * SECOND}, true)
    AND t + {10 * SECOND} <= {FINAL_WATERMARK}"""

STREAM_LATE = f"""
WITH {ARRIVALS},
routed AS (
    SELECT batch_no, if(late, 'late', 'on_time') AS route, t FROM arrivals
    UNION ALL
    SELECT batch_no, if(data IS NULL, 'no_observation', 'not_finite'), epoch_us(event_time)
    FROM breakpoints WHERE NOT coalesce(isfinite(data), false))
SELECT batch_no, route, count(*) AS row_count, make_timestamp(min(t)) AS first_time,
       make_timestamp(max(t)) AS last_time
FROM routed GROUP BY ALL"""

STREAM_LATEST_VALUE = f"""
WITH {POINTS}
SELECT id, make_timestamp(max(t)) AS latest_time, last(v ORDER BY t, v) AS latest_value,
       count(*) AS point_count
FROM points GROUP BY id"""

STREAM_CHANGE_FILTER = f"""
WITH {_KEPT_INSTANTS}
SELECT id, make_timestamp(t) AS event_time, v::FLOAT AS data,
       lag(v::FLOAT) OVER (PARTITION BY id ORDER BY t) AS previous_data
FROM instants WHERE t <= {FINAL_WATERMARK} QUALIFY data IS DISTINCT FROM previous_data"""

STREAM_DQ_MONITOR = f"""
SELECT make_timestamp({floor('epoch_us(window_start)', MINUTE)}) AS minute_start,
       count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (copy_no = 2) AS duplicate_windows,
       null_count + nan_count + duplicate_windows = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY id, window_start) AS copy_no FROM stored_windows)
GROUP BY 1"""
