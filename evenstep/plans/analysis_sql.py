"""DuckDB reference SQL for the exact, non-iterative queries in ``analysis``."""

from evenstep.plans.shared_sql import RESAMPLED, SECOND, floor


def _correlation_sql(lags: list[int], series: str, partner: str) -> str:
    return f"""
WITH {RESAMPLED}
SELECT a.id, lag_seconds, count(b.value) AS pair_count,
       if(min(b.value) < max(b.value)
          AND count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1,
          corr(a.value, b.value), NULL) AS correlation
FROM (SELECT *, unnest({lags}) AS lag_seconds FROM windows WHERE {series}) a
LEFT JOIN windows b ON b.id = {partner} AND b.w = a.w - lag_seconds * {SECOND}
GROUP BY a.id, lag_seconds"""


ALIGN_SERIES = f"""
WITH {RESAMPLED}
SELECT make_timestamp(w) AS window_start, a.value AS value_a, b.value AS value_b,
       coalesce(a.n > 0, false) AS observed_a, coalesce(b.n > 0, false) AS observed_b
FROM (SELECT * FROM windows WHERE id = 'A') a
FULL JOIN (SELECT * FROM windows WHERE id = 'B') b USING (w)"""

CROSS_SERIES_TOTALS = f"""
WITH {RESAMPLED}
SELECT make_timestamp(w) AS window_start, count(*) AS series_count,
       count(*) FILTER (n > 0) AS observed_count, sum(value) AS total, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM windows GROUP BY w"""

ROLLING_STATS = f"""
WITH {RESAMPLED}
SELECT id, make_timestamp(w) AS window_start, value,
       value - lag(value) OVER (PARTITION BY id ORDER BY w) AS delta,
       avg(value) OVER recent AS rolling_mean, min(value) OVER recent AS rolling_min,
       max(value) OVER recent AS rolling_max
FROM windows WINDOW recent AS (PARTITION BY id ORDER BY w ROWS 59 PRECEDING)"""

AUTOCORRELATION = _correlation_sql(
    [1, 10, 60, 80, 120, 240], series="true", partner="a.id"
)

LAGGED_CORRELATION = _correlation_sql(
    [*range(-30, 31, 10)], series="id != 'A'", partner="'A'"
)

AUTOREGRESSION_FIT = f"""
WITH {RESAMPLED},
pairs AS (SELECT *, lag(value) OVER (PARTITION BY id ORDER BY w) AS earlier FROM windows)
SELECT id, count(*) AS pair_count,
       if(min(earlier) < max(earlier), regr_slope(value, earlier), 0) AS slope,
       avg(value) - slope * avg(earlier) AS intercept,
       intercept + slope * arg_max(value, w) AS next_value
FROM pairs WHERE earlier IS NOT NULL GROUP BY id"""

SEASONAL_ANOMALIES = f"""
WITH {RESAMPLED},
slotted AS (
    SELECT *, avg(value) OVER (PARTITION BY id, (w - {floor('w', 240 * SECOND)}) // {10 * SECOND})
                  AS expected
    FROM windows),
scored AS (SELECT *, sqrt(avg((value - expected) ** 2) OVER (PARTITION BY id)) AS rms FROM slotted)
SELECT id, make_timestamp(w) AS window_start, value, expected, (value - expected) / rms AS score
FROM scored WHERE rms >= 0.000001 AND abs(value - expected) / rms > 4.000001"""
