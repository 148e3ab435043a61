-- Landed plays strictly after the listener's exact stored high-water mark (now 2024-12-20 minus 90 days if none).
WITH ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_log),
cursors AS (
    SELECT i.listener_id, coalesce(max(p.played_at_utc), TIMESTAMP '2024-12-20 00:00:00' - INTERVAL 90 DAY) AS cursor_ts
    FROM ids i LEFT JOIN play_log p ON p.listener_id = i.listener_id GROUP BY i.listener_id
)
SELECT f.listener_id, f.played_at_utc, f.played_date_utc, f.song_name, f.artist_name, f.song_duration_ms, f.song_link,
    f.album_art_link, f.album_name, f.album_id, f.artist_id, f.track_id, f.last_updated_datetime_utc
FROM ({{flatten_plays}}) f LEFT JOIN cursors c ON c.listener_id = f.listener_id
WHERE c.cursor_ts IS NULL OR f.played_at_utc > c.cursor_ts
