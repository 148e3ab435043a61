-- play_log plus, for each archive play key it lacks, the archive copy with the smallest file path, then line.
WITH cand AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY listener_id, played_at_utc ORDER BY file_path, line_no) AS rn
        FROM ({{read_play_archive}}) WHERE played_at_utc IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM play_log
UNION ALL
SELECT c.listener_id, c.played_at_utc, c.played_date_utc, c.song_name, c.artist_name, c.song_duration_ms, c.song_link,
    c.album_art_link, c.album_name, c.album_id, c.artist_id, c.track_id, CAST(NULL AS TIMESTAMP), 'api'
FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM play_log p WHERE p.listener_id = c.listener_id AND p.played_at_utc = c.played_at_utc)
