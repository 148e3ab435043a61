-- Archive text rows typed leniently: two time layouts, durations rounded half away from zero, empty text as NULL.
WITH t AS (
    SELECT *,
        CASE WHEN regexp_matches(played_at_utc, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z)$')
             THEN TRY_CAST(replace(replace(played_at_utc, 'Z', ''), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM play_archive
)
SELECT listener_id, file_path, line_no, ts AS played_at_utc, CAST(ts AS DATE) AS played_date_utc,
    nullif(song_name, '') AS song_name, nullif(artist_name, '') AS artist_name,
    TRY_CAST(round(TRY_CAST(song_duration_ms AS DECIMAL(38, 6)), 0) AS INTEGER) AS song_duration_ms,
    nullif(song_link, '') AS song_link, nullif(album_art_link, '') AS album_art_link, nullif(album_name, '') AS album_name,
    nullif(album_id, '') AS album_id, nullif(artist_id, '') AS artist_id, nullif(track_id, '') AS track_id,
    CAST(NULL AS TIMESTAMP) AS last_updated_datetime_utc
FROM t
