-- Landed plays at or before the listener's stored high-water mark that play_log lacks.
WITH marks AS (SELECT listener_id, max(played_at_utc) AS mark FROM play_log GROUP BY listener_id),
firsts AS (
    SELECT listener_id, played_at_utc, min(last_updated_datetime_utc) AS first_fetched_at
    FROM ({{flatten_plays}}) GROUP BY listener_id, played_at_utc
)
SELECT f.listener_id, f.played_at_utc, f.first_fetched_at,
    CAST(date_diff('microsecond', f.played_at_utc, f.first_fetched_at) AS DOUBLE) / 3600000000.0 AS lag_hours
FROM firsts f JOIN marks m ON m.listener_id = f.listener_id
WHERE f.played_at_utc <= m.mark
  AND NOT EXISTS (SELECT 1 FROM play_log p WHERE p.listener_id = f.listener_id AND p.played_at_utc = f.played_at_utc)
