-- Per listener: unflagged plays by the state of their artist's genre.
WITH kept AS (
    SELECT p.* FROM play_log p
    WHERE NOT EXISTS (
        SELECT 1 FROM excluded_plays e WHERE e.listener_id = p.listener_id AND e.played_at_utc = p.played_at_utc
    )
)
SELECT k.listener_id, count(*) AS plays,
    count(*) FILTER (WHERE g.artist_id IS NULL) AS no_artist_row,
    count(*) FILTER (WHERE g.artist_id IS NOT NULL AND g.artist_genre IS NULL) AS null_genre,
    count(*) FILTER (WHERE g.artist_id IS NOT NULL AND g.artist_genre = '') AS empty_genre,
    count(*) FILTER (WHERE g.artist_id IS NOT NULL AND g.artist_genre <> '') AS with_genre
FROM kept k LEFT JOIN artist_genres g ON g.artist_id = k.artist_id
GROUP BY k.listener_id
