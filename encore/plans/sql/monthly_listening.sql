-- Per listener and local month: plays, minutes, active days, distinct tracks and artists, first-heard artists.
WITH fact AS ({{fact}}),
m AS (
    SELECT listener_id, CAST(date_trunc('month', played_date) AS DATE) AS month_start,
        count(*) AS plays,
        CAST(sum(song_duration_ms) AS DOUBLE) / 60000.0 AS minutes,
        count(DISTINCT played_date) AS active_days,
        count(DISTINCT track_id) AS distinct_tracks,
        count(DISTINCT artist_id) AS active_artists
    FROM fact GROUP BY 1, 2
),
firsts AS (
    SELECT listener_id, CAST(date_trunc('month', min(played_date)) AS DATE) AS month_start
    FROM fact WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id
),
n AS (SELECT listener_id, month_start, count(*) AS new_artists FROM firsts GROUP BY 1, 2)
SELECT m.listener_id, m.month_start, m.plays, m.minutes, m.active_days, m.distinct_tracks, m.active_artists,
    CAST(coalesce(n.new_artists, 0) AS BIGINT) AS new_artists
FROM m LEFT JOIN n ON n.listener_id = m.listener_id AND n.month_start = m.month_start
