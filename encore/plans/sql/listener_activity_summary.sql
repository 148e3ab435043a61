-- One overview row per listener over the raw play table.
WITH ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_log)
SELECT i.listener_id,
    count(p.listener_id) AS plays,
    min(p.played_at_utc) AS first_played_at,
    max(p.played_at_utc) AS last_played_at,
    count(DISTINCT p.played_date_utc) AS active_days,
    count(DISTINCT p.track_id) AS distinct_tracks,
    count(DISTINCT p.artist_id) AS distinct_artists,
    count(p.listener_id) FILTER (WHERE p.song_duration_ms IS NULL) AS null_duration_plays
FROM ids i LEFT JOIN play_log p ON p.listener_id = i.listener_id
GROUP BY i.listener_id
