-- The listening fact: unflagged plays in Chicago wall time with calendar columns, genre and minutes.
SELECT
    listener_id,
    played_at_utc,
    played_at,
    CAST(played_at AS DATE) AS played_date,
    rpad(dayname(CAST(played_at AS DATE)), 9, ' ') AS played_at_day_of_week,
    CAST(year(played_at) AS INTEGER) AS played_at_year,
    CAST(month(played_at) AS INTEGER) AS played_at_month,
    CAST(day(played_at) AS INTEGER) AS played_at_day,
    CAST(week(CAST(played_at AS DATE) - CAST(dayofweek(CAST(played_at AS DATE)) AS INTEGER)) AS INTEGER) AS played_at_week_number,
    CAST(hour(played_at) AS INTEGER) AS played_at_hour,
    song_name,
    artist_name,
    artist_genre,
    song_duration_ms,
    CAST(song_duration_ms AS DOUBLE) / 60000.0 AS song_duration_mins,
    song_link,
    album_art_link,
    album_name,
    album_id,
    artist_id,
    track_id,
    last_updated_datetime,
    source
FROM (
    SELECT
        p.*,
        g.artist_genre,
        timezone('America/Chicago', timezone('UTC', p.played_at_utc)) AS played_at,
        timezone('America/Chicago', timezone('UTC', p.last_updated_datetime_utc)) AS last_updated_datetime
    FROM play_log p
    LEFT JOIN artist_genres g ON g.artist_id = p.artist_id
    WHERE NOT EXISTS (
        SELECT 1 FROM excluded_plays e
        WHERE e.listener_id = p.listener_id AND e.played_at_utc = p.played_at_utc
    )
) x
