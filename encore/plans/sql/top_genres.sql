-- Top 20 genres per listener from 2024-11-01 to 2024-11-30 via each play's artist genre.
SELECT listener_id, CAST(rnk AS INTEGER) AS rank, genre, play_count FROM (
    SELECT p.listener_id, g.artist_genre AS genre, count(*) AS play_count,
        row_number() OVER (PARTITION BY p.listener_id ORDER BY count(*) DESC, g.artist_genre ASC NULLS LAST) AS rnk
    FROM play_log p JOIN artist_genres g ON g.artist_id = p.artist_id
    WHERE p.played_date_utc BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
      AND g.artist_genre IS NOT NULL AND g.artist_genre <> ''
    GROUP BY p.listener_id, g.artist_genre
) WHERE rnk <= 20
