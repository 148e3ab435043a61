-- One row per fact row and missing required column (duration only for 'api' plays).
WITH fact AS ({{fact}})
SELECT listener_id, played_at_utc, 'played_at' AS failed_column FROM fact WHERE played_at IS NULL
UNION ALL SELECT listener_id, played_at_utc, 'song_name' FROM fact WHERE song_name IS NULL
UNION ALL SELECT listener_id, played_at_utc, 'artist_name' FROM fact WHERE artist_name IS NULL
UNION ALL SELECT listener_id, played_at_utc, 'song_duration_mins' FROM fact
    WHERE song_duration_mins IS NULL AND source = 'api'
