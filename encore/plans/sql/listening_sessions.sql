-- Sessions of listening: a play more than 30 minutes after the one before it opens a new one.
WITH plays AS (
    SELECT *, played_at_utc - lag(played_at_utc) OVER (PARTITION BY listener_id ORDER BY played_at_utc) AS pause
    FROM ({{fact}})
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY listener_id ORDER BY played_at_utc RANGE UNBOUNDED PRECEDING) AS session_no
    FROM plays
)
SELECT listener_id, session_no, min(played_at_utc) AS started_at_utc, max(played_at_utc) AS ended_at_utc, count(*) AS plays,
    sum(song_duration_ms) / 60000.0 AS minutes, count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists
FROM numbered
GROUP BY listener_id, session_no
