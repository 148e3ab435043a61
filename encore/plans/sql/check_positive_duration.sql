-- Fact rows with a duration of zero or less.
WITH fact AS ({{fact}})
SELECT listener_id, played_at_utc, song_duration_ms FROM fact WHERE song_duration_mins <= 0
