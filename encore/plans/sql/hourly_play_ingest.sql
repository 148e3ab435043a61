-- play_log after upserting the winning landed play of every key: incoming values win, stored date and source stay.
WITH w AS ({{winning_plays}})
SELECT p.listener_id, p.played_at_utc, p.played_date_utc,
    CASE WHEN w.listener_id IS NULL THEN p.song_name ELSE w.song_name END AS song_name,
    CASE WHEN w.listener_id IS NULL THEN p.artist_name ELSE w.artist_name END AS artist_name,
    CASE WHEN w.listener_id IS NULL THEN p.song_duration_ms ELSE w.song_duration_ms END AS song_duration_ms,
    CASE WHEN w.listener_id IS NULL THEN p.song_link ELSE w.song_link END AS song_link,
    CASE WHEN w.listener_id IS NULL THEN p.album_art_link ELSE w.album_art_link END AS album_art_link,
    CASE WHEN w.listener_id IS NULL THEN p.album_name ELSE w.album_name END AS album_name,
    CASE WHEN w.listener_id IS NULL THEN p.album_id ELSE w.album_id END AS album_id,
    CASE WHEN w.listener_id IS NULL THEN p.artist_id ELSE w.artist_id END AS artist_id,
    CASE WHEN w.listener_id IS NULL THEN p.track_id ELSE w.track_id END AS track_id,
    CASE WHEN w.listener_id IS NULL THEN p.last_updated_datetime_utc ELSE w.last_updated_datetime_utc END AS last_updated_datetime_utc,
    p.source
FROM play_log p LEFT JOIN w ON w.listener_id = p.listener_id AND w.played_at_utc = p.played_at_utc
UNION ALL
SELECT w.listener_id, w.played_at_utc, w.played_date_utc, w.song_name, w.artist_name, w.song_duration_ms, w.song_link,
    w.album_art_link, w.album_name, w.album_id, w.artist_id, w.track_id, w.last_updated_datetime_utc, 'api'
FROM w WHERE NOT EXISTS (SELECT 1 FROM play_log p WHERE p.listener_id = w.listener_id AND p.played_at_utc = w.played_at_utc)
