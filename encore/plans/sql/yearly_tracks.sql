-- Per listener and local year 2022-2024: each track in first-play order with greatest names.
WITH fact AS ({{fact}}),
t AS (
    SELECT listener_id, played_at_year, track_id, min(played_at) AS first_played_at,
        max(song_name) AS song_name, max(artist_name) AS artist_name
    FROM fact
    WHERE track_id IS NOT NULL AND played_at_year IN (2022, 2023, 2024)
    GROUP BY listener_id, played_at_year, track_id
)
SELECT listener_id, played_at_year,
    CAST(row_number() OVER (PARTITION BY listener_id, played_at_year ORDER BY first_played_at, track_id) AS INTEGER) AS position,
    track_id, first_played_at, song_name, artist_name
FROM t
