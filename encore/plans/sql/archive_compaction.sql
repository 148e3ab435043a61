-- Each archive play once, in the file of its own UTC day, numbered by play time, with its original text fields.
WITH typed AS (
    SELECT a.*, r.played_at_utc AS ts
    FROM play_archive a JOIN ({{read_play_archive}}) r ON r.file_path = a.file_path AND r.line_no = a.line_no
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY listener_id, ts ORDER BY file_path, line_no) AS rn
        FROM typed WHERE ts IS NOT NULL
    ) WHERE rn = 1
),
placed AS (
    SELECT *, 'archive/' || CAST(listener_id AS VARCHAR) || '/' || strftime(CAST(ts AS DATE), '%Y/%m/%Y-%m-%d') || '.csv' AS new_path
    FROM kept
)
SELECT listener_id, new_path AS file_path,
    CAST(row_number() OVER (PARTITION BY new_path ORDER BY ts) AS INTEGER) AS line_no,
    played_at_utc, played_date_utc, song_name, artist_name, song_duration_ms, song_link, album_art_link, album_name,
    album_id, artist_id, track_id, last_updated_datetime_utc
FROM placed
