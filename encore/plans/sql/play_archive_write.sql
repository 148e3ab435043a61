-- The winning landed plays as read back from the archive: folder year, month and day of the UTC play time.
SELECT listener_id, CAST(year(played_at_utc) AS INTEGER) AS year, CAST(month(played_at_utc) AS INTEGER) AS month,
    CAST(day(played_at_utc) AS INTEGER) AS day, played_at_utc, played_date_utc, song_name, artist_name, song_duration_ms,
    song_link, album_art_link, album_name, album_id, artist_id, track_id, last_updated_datetime_utc
FROM ({{winning_plays}})
