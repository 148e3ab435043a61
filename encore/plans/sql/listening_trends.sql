-- Daily minutes and the 7-active-day rolling mean with change and percent change (integer rounding).
WITH fact AS ({{fact}}),
days AS (
    SELECT listener_id, played_date, CAST(sum(song_duration_ms) AS BIGINT) AS ms
    FROM fact GROUP BY listener_id, played_date
),
win AS (
    SELECT
        listener_id, played_date, ms,
        lag(ms) OVER (PARTITION BY listener_id ORDER BY played_date) AS prev_ms,
        CAST(sum(ms) OVER w7 AS BIGINT) AS s7,
        count(ms) OVER w7 AS n7
    FROM days
    WINDOW w7 AS (PARTITION BY listener_id ORDER BY played_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
avg7 AS (
    SELECT *,
        CASE WHEN n7 > 0 THEN (2 * 100 * s7 + 60000 * n7) // (2 * 60000 * n7) END AS avg_h
    FROM win
),
lagged AS (
    SELECT *, lag(avg_h) OVER (PARTITION BY listener_id ORDER BY played_date) AS prev_avg_h FROM avg7
)
SELECT
    listener_id,
    'daily' AS granularity,
    played_date AS period_start_date,
    CAST(ms AS DOUBLE) / 60000.0 AS total_listening_mins,
    CAST(ms - prev_ms AS DOUBLE) / 60000.0 AS change_in_mins,
    CASE WHEN prev_ms <> 0 THEN
        CAST(sign(ms - prev_ms) * sign(prev_ms) * ((2 * abs(10000 * (ms - prev_ms)) + abs(prev_ms)) // (2 * abs(prev_ms))) AS DOUBLE) / 100.0
    END AS pct_change
FROM lagged
UNION ALL
SELECT
    listener_id,
    'rolling_7day',
    played_date,
    CAST(avg_h AS DOUBLE) / 100.0,
    CAST(avg_h - prev_avg_h AS DOUBLE) / 100.0,
    CASE WHEN prev_avg_h <> 0 THEN
        CAST(sign(avg_h - prev_avg_h) * sign(prev_avg_h)
        * ((2 * abs(10000 * (avg_h - prev_avg_h)) + abs(prev_avg_h)) // (2 * abs(prev_avg_h))) AS DOUBLE) / 100.0
    END
FROM lagged
