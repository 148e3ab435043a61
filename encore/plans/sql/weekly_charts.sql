-- The 100 most played tracks of each week, compared with all earlier charts.
WITH counts AS (
    SELECT CAST(date_trunc('week', played_date_utc) AS DATE) AS week_start, track_id, min(song_name) AS song_name,
        min(artist_name) AS artist_name, count(*) AS plays, count(DISTINCT listener_id) AS listeners
    FROM play_log WHERE track_id IS NOT NULL AND played_date_utc IS NOT NULL GROUP BY ALL
),
chart AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id) AS INTEGER) AS rank
    FROM counts QUALIFY rank <= 100
)
SELECT c.week_start, c.rank, c.track_id, c.song_name, c.artist_name, c.plays, c.listeners,
    (SELECT p.rank FROM chart p WHERE p.track_id = c.track_id AND p.week_start = c.week_start - 7) AS previous_rank,
    (SELECT min(p.rank) FROM chart p WHERE p.track_id = c.track_id AND p.week_start <= c.week_start) AS peak_rank,
    (SELECT count(*) FROM chart p WHERE p.track_id = c.track_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c
