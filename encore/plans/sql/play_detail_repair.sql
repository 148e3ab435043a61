-- Each missing detail takes the most frequent value among the plays with the same song link.
WITH found AS (
    SELECT song_link, 'song_name' AS part, song_name AS text, NULL AS number FROM play_log
    UNION ALL SELECT song_link, 'artist_name', artist_name, NULL FROM play_log
    UNION ALL SELECT song_link, 'song_duration_ms', NULL, song_duration_ms FROM play_log
    UNION ALL SELECT song_link, 'artist_id', artist_id, NULL FROM play_log
    UNION ALL SELECT song_link, 'track_id', track_id, NULL FROM play_log
),
best AS (
    SELECT song_link, part, text, number FROM found WHERE song_link <> '' AND (text <> '' OR number > 0)
    GROUP BY song_link, part, text, number
    QUALIFY row_number() OVER (PARTITION BY song_link, part ORDER BY count(*) DESC, text, number) = 1
),
usual AS (
    SELECT song_link, max(text) FILTER (part = 'song_name') AS song_name, max(text) FILTER (part = 'artist_name') AS artist_name,
        max(number) FILTER (part = 'song_duration_ms') AS song_duration_ms, max(text) FILTER (part = 'artist_id') AS artist_id,
        max(text) FILTER (part = 'track_id') AS track_id
    FROM best GROUP BY song_link
)
SELECT p.listener_id, p.played_at_utc, p.played_date_utc, coalesce(p.song_name, u.song_name) AS song_name,
    coalesce(p.artist_name, u.artist_name) AS artist_name,
    CAST(coalesce(p.song_duration_ms, u.song_duration_ms) AS INTEGER) AS song_duration_ms, p.song_link, p.album_art_link,
    p.album_name, p.album_id, coalesce(p.artist_id, u.artist_id) AS artist_id, coalesce(p.track_id, u.track_id) AS track_id,
    p.last_updated_datetime_utc, p.source
FROM play_log p LEFT JOIN usual u ON u.song_link = p.song_link
