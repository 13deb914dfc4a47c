"""DuckDB reference SQL for the output of the ``upkeep`` queries."""

from evenstep.plans.shared_sql import (
    ARRIVALS,
    INSTANTS,
    MINUTE,
    POINTS,
    RESAMPLED,
    SECOND,
    floor,
    in_outage,
    window_columns,
    windows,
)

# Parquet statistics exclude NaN, so a WHERE filter on NaN can incorrectly prune row groups.
SANITY_CHECK_JOB = """
WITH checks AS (
    SELECT 'nan' AS check_name, count(*) FILTER (isnan(value)) AS violations FROM stored_windows
    UNION ALL SELECT 'null', count(*) FROM stored_windows WHERE value IS NULL
    UNION ALL SELECT 'duplicate', count(*)
    FROM (SELECT id FROM stored_windows GROUP BY id, window_start HAVING count(*) > 1))
SELECT *, (SELECT count(*) FROM stored_windows) AS checked_rows, violations = 0 AS passed
FROM checks"""

DQ_NAN_NULL = """
SELECT id, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       make_timestamp(min(bad_t)) AS first_bad, make_timestamp(max(bad_t)) AS last_bad
FROM (SELECT *, if(isfinite(value), NULL, epoch_us(window_start)) AS bad_t FROM stored_windows)
GROUP BY id"""

DQ_DUPLICATES = """
SELECT id, make_timestamp(epoch_us(window_start)) AS window_start, count(*) AS row_count,
       count(DISTINCT value) + bool_or(value IS NULL)::INT AS distinct_values
FROM stored_windows GROUP BY 1, 2 HAVING count(*) > 1"""

DQ_SPACING = """
WITH starts AS (
    SELECT DISTINCT id, window_size, epoch_us(window_start) AS t
    FROM stored_windows WHERE window_size > 0),
linked AS (SELECT *, lag(t) OVER (PARTITION BY id, window_size ORDER BY t) AS before FROM starts)
SELECT id, window_size, make_timestamp(t) AS window_start, make_timestamp(before) AS previous_start,
       CASE WHEN before IS NULL THEN 'first' WHEN t - before = window_size * 1000 THEN 'even'
            WHEN t - before > window_size * 1000 THEN 'hole' ELSE 'overlap' END AS spacing,
       t % (window_size * 1000) != 0 AS off_grid
FROM linked WHERE off_grid OR spacing IN ('hole', 'overlap')"""

DQ_INPUT_PROFILE = f"""
WITH {POINTS},
row_counts AS (
    SELECT id, count(*) AS row_count, count(*) - count(data) AS null_count,
           count(*) FILTER (NOT isfinite(data)) AS not_finite_count,
           count(*) FILTER (isfinite(data)) AS point_count
    FROM breakpoints GROUP BY id),
repeats AS (
    SELECT id, sum(n - versions)::BIGINT AS repeated, count(*) FILTER (versions > 1) AS conflicts
    FROM (SELECT id, count(*) AS n, count(DISTINCT v) AS versions FROM points GROUP BY id, t)
    GROUP BY id),
appends AS (
    SELECT id, ingest_time, max(max(t)) OVER (PARTITION BY id ORDER BY ingest_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM points GROUP BY id, ingest_time),
disorder AS (
    SELECT id, count(*) AS overtaken FROM points JOIN appends USING (id, ingest_time)
    WHERE t < newest GROUP BY id)
SELECT row_counts.*, coalesce(repeated, 0) AS repeated_points,
       coalesce(conflicts, 0) AS conflicting_instants, coalesce(overtaken, 0) AS out_of_order
FROM row_counts LEFT JOIN repeats USING (id) LEFT JOIN disorder USING (id)"""

DQ_STATE_INVARIANTS = """
SELECT id, 'state_missing' AS rule_name FROM stored_windows ANTI JOIN saved_state USING (id)
UNION SELECT id, 'carry_lost' FROM saved_state SEMI JOIN stored_windows USING (id)
      WHERE last_before.event_time IS NULL OR last_before.value IS NULL
UNION SELECT id, 'carry_ahead' FROM saved_state
      WHERE epoch_us(last_before.event_time) >= next_start * 1000
UNION SELECT id, 'buffer_behind' FROM (SELECT *, unnest(data_buffer) AS reading FROM saved_state)
      WHERE epoch_us(reading.event_time) < next_start * 1000
UNION SELECT id, 'would_repeat' FROM saved_state JOIN stored_windows USING (id)
      WHERE epoch_us(window_start) >= next_start * 1000
UNION SELECT id, 'would_skip' FROM saved_state JOIN stored_windows USING (id) GROUP BY id
      HAVING bool_and(epoch_us(window_start) + window_size * 1000 < next_start * 1000)"""

PROVENANCE_AUDIT = r"""
WITH calls AS (
    SELECT id, window_size, coalesce(info, '') AS label, count(*) AS row_count,
           count(DISTINCT window_start) AS distinct_starts
    FROM stored_windows GROUP BY ALL),
split AS (
    SELECT *, string_split(label, ' ') AS word,
           try_strptime(word[4] || ' ' || word[5], '%Y-%m-%d %H:%M:%S.%g') AS since,
           try_strptime(word[7] || ' ' || word[8], '%Y-%m-%d %H:%M:%S.%g') AS until,
           regexp_full_match(label, replace('\d{1,9} (data|timeout) path T -> T',
                                            'T', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}'))
               AND since IS NOT NULL AND until IS NOT NULL AS sound
    FROM calls)
SELECT id, window_size, label AS info, if(sound, try_cast(word[1] AS INT), NULL) AS call_no,
       if(sound, word[2], NULL) AS cause, if(sound, since, NULL) AS span_start,
       if(sound, until, NULL) AS span_end,
       CASE WHEN NOT sound OR window_size <= 0 THEN NULL WHEN until < since THEN 0
            ELSE (epoch_ms(until) - epoch_ms(since)) // window_size + 1 END AS expected_windows,
       row_count, distinct_starts,
       coalesce(row_count = expected_windows AND distinct_starts = expected_windows, false)
           AS complete
FROM split"""

REPAIR_STORED_WINDOWS = """
WITH usable AS (
    SELECT id, window_size, epoch_us(window_start) AS t, max(value) AS v, count(*) AS n
    FROM stored_windows
    WHERE isfinite(value) AND window_size > 0
      AND epoch_us(window_start) % (greatest(window_size, 1) * 1000) = 0
    GROUP BY ALL),
grid AS (
    SELECT id, window_size, unnest(generate_series(min(t), max(t), window_size * 1000)) AS w
    FROM usable GROUP BY id, window_size)
SELECT g.id, v AS value, make_timestamp(w) AS window_start, g.window_size,
       CASE WHEN t < w THEN 'filled' WHEN n > 1 THEN 'merged' ELSE 'kept' END AS repair
FROM grid g ASOF JOIN usable u ON g.id = u.id AND g.window_size = u.window_size AND g.w >= u.t"""

REBUILD_JOB = f"""
WITH {RESAMPLED}
SELECT id, make_timestamp(w)::DATE AS window_date, count(*) AS window_count,
       make_timestamp(min(w)) AS first_start, make_timestamp(max(w)) AS last_start,
       avg(value) AS mean_value
FROM windows GROUP BY ALL"""

COMPACT_BREAKPOINTS = """
SELECT id, data, make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(ingest_time)) AS ingest_time, batch_no,
       make_timestamp(epoch_us(event_time))::DATE AS date
FROM breakpoints"""

RETENTION_JOB = """
WITH marked AS (
    SELECT *, event_time < TIMESTAMPTZ '2025-03-15 00:00:00+00' AS expired FROM breakpoints)
SELECT id, data, make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(ingest_time)) AS ingest_time, batch_no
FROM marked WHERE NOT expired OR isfinite(data)
QUALIFY NOT expired OR 1 = row_number() OVER (
    PARTITION BY id, expired ORDER BY event_time DESC, data DESC, ingest_time, batch_no)"""

TAKEOVER_JOB = f"""
WITH {POINTS}, {windows(last=f'SELECT max(t) - {MINUTE} FROM points')},
ends AS (
    SELECT id, max(epoch_us(window_start) + window_size * 1000) AS t
    FROM stored_windows GROUP BY id)
SELECT id, value, make_timestamp(epoch_us(window_start)) AS windowStart, window_size AS windowSize,
       info
FROM stored_windows
UNION ALL
SELECT {window_columns()}, 'takeover' FROM windows LEFT JOIN ends USING (id)
WHERE t IS NULL OR w >= t"""

MIGRATE_FORMAT_JOB = """
WITH entries AS (
    SELECT 'breakpoints' AS table_name, id, 1 AS n_rows, true AS present, event_time AS t,
           data::DOUBLE AS v
    FROM breakpoints
    UNION ALL SELECT 'stored_windows', id, 1, true, window_start, value FROM stored_windows
    UNION ALL SELECT 'saved_state', id, n_rows, r IS NOT NULL, r.event_time, r.value
    FROM (SELECT id, 1 AS n_rows, last_before AS r FROM saved_state
          UNION ALL SELECT id, 0, unnest(data_buffer) FROM saved_state))
SELECT table_name, id, 'orc' AS table_format, sum(n_rows)::BIGINT AS row_count,
       count(*) FILTER (present) AS reading_count,
       count(*) FILTER (present AND v IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(v)) AS not_finite_count,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
       make_timestamp(min(epoch_us(t))) AS first_time, make_timestamp(max(epoch_us(t))) AS last_time
FROM entries GROUP BY table_name, id"""

CLOSED_BOUNDARY = f"""
WITH batches AS (
    SELECT batch_no, count(*) AS row_count, count(*) FILTER (isfinite(data)) AS point_count,
           max(max(epoch_us(event_time)) FILTER (isfinite(data))) OVER (ORDER BY batch_no)
               - {MINUTE} AS t
    FROM breakpoints GROUP BY batch_no)
SELECT batch_no, row_count, point_count, make_timestamp({floor('t', 1000)}) AS watermark,
       make_timestamp({floor('t')}) AS closed_before,
       make_timestamp({floor('t')} + {SECOND}) AS settled_before
FROM batches"""

LATE_ROWS = f"""
WITH {ARRIVALS},
consumed AS (
    SELECT id, b.batch_no, max(t) AS newest
    FROM points p JOIN watermarks b ON p.batch_no < b.batch_no AND p.t <= b.watermark GROUP BY ALL)
SELECT id, v::FLOAT AS data, make_timestamp(t) AS event_time, batch_no,
       make_timestamp(a.watermark) AS watermark, a.watermark - t AS behind_us,
       coalesce(newest > t, false) AS superseded
FROM arrivals a LEFT JOIN consumed USING (id, batch_no) WHERE late"""

SPLIT_AT_BOUNDARY = f"""
WITH {POINTS}
SELECT id, v::FLOAT AS data, make_timestamp(t) AS event_time,
       make_timestamp(edge) AS boundary, t < edge AS settled
FROM (SELECT *, {floor(f'max(t) OVER () - {MINUTE}')} + {SECOND} AS edge FROM points)"""

LATE_MERGE = f"""
WITH {ARRIVALS}, {windows()}, {windows("kept", name="on_time")}
SELECT {window_columns()}, old_value
FROM windows LEFT JOIN (SELECT id, w, value AS old_value FROM on_time) USING (id, w)"""

WATERMARK_TUNING = f"WITH {ARRIVALS} " + " UNION ALL ".join(
    f"""
SELECT {delay} AS delay_seconds, count(*) AS late_points, count(DISTINCT id) AS affected_series,
       count(DISTINCT (id, {floor('t')})) AS affected_windows,
       count(*) / nullif((SELECT count(*) FROM points), 0) AS late_share
FROM arrivals WHERE t <= watermark + {MINUTE} - {delay * SECOND}"""
    for delay in (0, 5, 30, 60, 120, 300)
)

WINDOW_SIZE_TUNING = f"WITH {POINTS} " + " UNION ALL ".join(f"""
(WITH {windows(size=size_ms * 1000)}
 SELECT {size_ms}::BIGINT AS window_size, (SELECT count(*) FROM windows) AS window_count,
        (SELECT count(*) FROM windows WHERE n = 0) AS filled_windows,
        avg(abs(v - value)) AS mean_error, max(abs(v - value)) AS max_error
 FROM points p JOIN windows ON p.id = windows.id AND w = {floor('t', size_ms * 1000)}
 HAVING count(*) > 0)""" for size_ms in (100, 1_000, 5_000, 20_000, 60_000))

FILL_COVERAGE = f"""
WITH {RESAMPLED},
aged AS (SELECT *, if(n > 0, 0, (w - {floor('carry_t')}) // {SECOND}) AS age FROM windows)
SELECT id, count(*) AS window_count, count(*) FILTER (n > 0) AS observed_windows,
       avg((n = 0)::INT) AS filled_share, max(age) AS longest_fill, arg_max(age, w) AS trailing_fill
FROM aged GROUP BY id"""

GAP_MASK_ERROR = f"""
WITH {INSTANTS}
SELECT m.id, count(*) AS masked_points, count(u.v) AS scored_points,
       avg(abs(m.v - u.v)) AS mean_error, max(abs(m.v - u.v)) AS max_error
FROM (SELECT * FROM points WHERE {in_outage('t')}) m
ASOF LEFT JOIN (SELECT * FROM instants WHERE NOT {in_outage('t')}) u ON m.id = u.id AND m.t > u.t
GROUP BY m.id"""
