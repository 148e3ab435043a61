-- Figures for 2024-12-09 to 2024-12-15, the Monday-to-Sunday week before the week of 2024-12-18.
WITH w AS (
    SELECT * FROM play_log WHERE played_date_utc BETWEEN DATE '2024-12-09' AND DATE '2024-12-15'
),
totals AS (
    SELECT listener_id, 'total' AS section, 1 AS rank, 'plays' AS label, count(*) AS value FROM w GROUP BY listener_id
    UNION ALL
    SELECT listener_id, 'total', 2, 'days', count(DISTINCT played_date_utc) FROM w GROUP BY listener_id
),
artists AS (
    SELECT listener_id, 'artist' AS section, rnk AS rank, artist_name AS label, value FROM (
        SELECT listener_id, artist_name, artist_id, count(*) AS value,
            row_number() OVER (PARTITION BY listener_id
                ORDER BY count(*) DESC, artist_name ASC NULLS LAST, artist_id ASC NULLS LAST) AS rnk
        FROM w GROUP BY listener_id, artist_name, artist_id
    ) WHERE rnk <= 20
),
songs AS (
    SELECT listener_id, 'song' AS section, rnk AS rank, song_name AS label, value FROM (
        SELECT listener_id, song_name, artist_name, track_id, count(*) AS value,
            row_number() OVER (PARTITION BY listener_id
                ORDER BY count(*) DESC, song_name ASC NULLS LAST, artist_name ASC NULLS LAST, track_id ASC NULLS LAST) AS rnk
        FROM w GROUP BY listener_id, song_name, artist_name, track_id
    ) WHERE rnk <= 20
),
genres AS (
    SELECT listener_id, 'genre' AS section, rnk AS rank, genre AS label, value FROM (
        SELECT w.listener_id, g.artist_genre AS genre, count(*) AS value,
            row_number() OVER (PARTITION BY w.listener_id ORDER BY count(*) DESC, g.artist_genre ASC) AS rnk
        FROM w JOIN artist_genres g ON g.artist_id = w.artist_id
        WHERE g.artist_genre IS NOT NULL AND g.artist_genre <> ''
        GROUP BY w.listener_id, g.artist_genre
    ) WHERE rnk <= 20
),
days AS (
    SELECT listener_id, 'day' AS section,
        row_number() OVER (PARTITION BY listener_id ORDER BY played_date_utc) AS rank,
        strftime(played_date_utc, '%Y-%m-%d') AS label, count(*) AS value
    FROM w GROUP BY listener_id, played_date_utc
)
SELECT listener_id, DATE '2024-12-09' AS week_start, section, CAST(rank AS INTEGER) AS rank, label,
    CAST(value AS BIGINT) AS value
FROM (SELECT * FROM totals UNION ALL SELECT * FROM artists UNION ALL SELECT * FROM songs
      UNION ALL SELECT * FROM genres UNION ALL SELECT * FROM days)
