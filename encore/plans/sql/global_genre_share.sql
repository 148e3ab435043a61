-- Per UTC month and genre: plays, listeners and share of the month's genre-matched plays.
WITH j AS (
    SELECT CAST(date_trunc('month', p.played_date_utc) AS DATE) AS month_start, g.artist_genre AS genre, p.listener_id
    FROM play_log p JOIN artist_genres g ON g.artist_id = p.artist_id
    WHERE g.artist_genre IS NOT NULL AND g.artist_genre <> ''
),
a AS (
    SELECT month_start, genre, count(*) AS plays, count(DISTINCT listener_id) AS listeners FROM j GROUP BY 1, 2
)
SELECT month_start, genre, plays, listeners,
    CAST(plays AS DOUBLE) / CAST(sum(plays) OVER (PARTITION BY month_start) AS DOUBLE) AS share
FROM a
