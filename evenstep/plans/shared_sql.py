"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They favour readability over performance, using a dense grid and as-of joins where the Spark code
uses run-length encoding. Timestamps are epoch microseconds. ``t`` is a point's event time, ``v``
its value and ``w`` a window's start.
"""

SECOND = 1_000_000
MINUTE = 60 * SECOND


def floor(expr: str, step: int | str = SECOND) -> str:
    """Return SQL that rounds ``expr`` down to a multiple of ``step``."""
    return f"(({expr}) - ((({expr}) % ({step})) + ({step})) % ({step}))"


def windows(
    points: str = "points",
    *,
    name: str = "windows",
    size: int = SECOND,
    first: str = "NULL",
    last: str = "SELECT max(t) FROM points",
) -> str:
    """Build CTEs that resample ``points`` into ``name(id, w, n, total, carry_t, carry_v, value)``.

    Each series starts at its first window or at ``first``, whichever is later, and ends with the
    window containing ``last``.
    """
    return f"""
{name}_own AS (
    SELECT id, {floor('t', size)} AS w, count(*) AS n, sum(v) AS total FROM {points} GROUP BY ALL),
{name}_grid AS (
    SELECT id, unnest(generate_series(greatest(min(w), {first}), ({last}), {size})) AS w
    FROM {name}_own GROUP BY id),
{name} AS (
    SELECT g.id, g.w, coalesce(o.n, 0) AS n, o.total, c.t AS carry_t, c.v AS carry_v,
           (coalesce(o.total, 0) + coalesce(c.v, 0))
               / (coalesce(o.n, 0) + (c.v IS NOT NULL)::INT) AS value
    FROM {name}_grid g
    LEFT JOIN {name}_own o ON g.id = o.id AND g.w = o.w
    ASOF LEFT JOIN (SELECT id, t, max(v) AS v FROM {points} GROUP BY ALL) c
        ON g.id = c.id AND g.w > c.t)"""


def window_columns(size: int = SECOND) -> str:
    """Return the SELECT list for a window table."""
    return f"id, value, make_timestamp(w) AS window_start, {size // 1000}::BIGINT AS window_size"


POINTS = """
points AS (
    SELECT id, epoch_us(event_time) AS t, data::DOUBLE AS v, batch_no, ingest_time
    FROM breakpoints WHERE isfinite(data))"""

INSTANTS = f"{POINTS}, instants AS (SELECT id, t, max(v) AS v FROM points GROUP BY ALL)"

RESAMPLED = f"{POINTS}, {windows()}"

ARRIVALS = f"""{POINTS},
watermarks AS (
    SELECT batch_no,
           max({floor('max(t)', 1000)}) OVER (ORDER BY batch_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {MINUTE} AS watermark,
           max({floor('max(t)', 1000)}) OVER (ORDER BY batch_no) - {MINUTE} AS next_watermark
    FROM points GROUP BY batch_no),
arrivals AS (
    SELECT *, coalesce(t <= watermark, false) AS late FROM points JOIN watermarks USING (batch_no)),
kept AS (SELECT * FROM arrivals WHERE NOT late)"""

FINAL_WATERMARK = "(SELECT max(next_watermark) FROM watermarks)"

SAVED_POINTS = """
saved_points AS (
    SELECT id, epoch_us(reading.event_time) AS t, reading.value AS v
    FROM (SELECT id, unnest(data_buffer) AS reading FROM saved_state
          UNION ALL SELECT id, last_before FROM saved_state)
    WHERE reading.event_time IS NOT NULL AND isfinite(reading.value))"""

FROM_SAVED_BOUNDARY = f"""
FROM windows LEFT JOIN saved_state USING (id)
WHERE next_start IS NULL OR w >= {floor('next_start * 1000')}"""


def in_outage(time_expr: str) -> str:
    """Return a SQL predicate that is true for the first 35 seconds of each 240-second period."""
    return f"({time_expr} - {floor(time_expr, 240 * SECOND)} < {35 * SECOND})"
