-- Days on which flags raised after 2023 hide a play: visible plays and minutes before and after.
WITH flags AS (
    SELECT listener_id, played_at_utc, coalesce(bool_or(flagged_at_utc <= TIMESTAMP '2024-01-01 00:00:00'), false) AS old
    FROM excluded_plays GROUP BY ALL
),
plays AS (
    SELECT p.listener_id, CAST(timezone('America/Chicago', timezone('UTC', p.played_at_utc)) AS DATE) AS played_date,
        p.song_duration_ms, f.old IS NOT NULL AS hidden
    FROM play_log p LEFT JOIN flags f ON f.listener_id = p.listener_id AND f.played_at_utc = p.played_at_utc
    WHERE f.old IS NOT TRUE
)
SELECT listener_id, played_date, count(*) AS plays_before, count(*) FILTER (NOT hidden) AS plays_after,
    sum(song_duration_ms) / 60000.0 AS minutes_before, sum(song_duration_ms) FILTER (NOT hidden) / 60000.0 AS minutes_after
FROM plays GROUP BY ALL HAVING bool_or(hidden)
