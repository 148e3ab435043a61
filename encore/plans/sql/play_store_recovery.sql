-- play_log without the rows from December 2024 on, plus every winning landed play that the rest lacks.
WITH kept AS (SELECT * FROM play_log WHERE played_at_utc < TIMESTAMP '2024-12-01 00:00:00')
SELECT * FROM kept
UNION ALL
SELECT w.listener_id, w.played_at_utc, w.played_date_utc, nullif(w.song_name, ''), nullif(w.artist_name, ''), w.song_duration_ms,
    nullif(w.song_link, ''), nullif(w.album_art_link, ''), nullif(w.album_name, ''), nullif(w.album_id, ''), nullif(w.artist_id, ''),
    nullif(w.track_id, ''), NULL, 'api'
FROM ({{winning_plays}}) w
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.listener_id = w.listener_id AND k.played_at_utc = w.played_at_utc)
