-- Plain projection of every fact row.
WITH fact AS ({{fact}})
SELECT listener_id, played_at_utc, played_at, song_name, artist_name, album_name, artist_genre,
    song_duration_mins, song_link, played_date, last_updated_datetime
FROM fact
