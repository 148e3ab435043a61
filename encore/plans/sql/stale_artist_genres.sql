-- Stored artists whose name or genre differs from their latest lookup.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC NULLS LAST, listener_id, page_no) AS rn
        FROM ({{fetched_artists}})
    ) WHERE rn = 1
)
SELECT g.artist_id, g.artist_name AS stored_name, l.artist_name AS fetched_name, g.artist_genre AS stored_genre,
    l.artist_genre AS fetched_genre, l.fetched_at
FROM artist_genres g JOIN latest l ON l.artist_id = g.artist_id
WHERE g.artist_name IS DISTINCT FROM l.artist_name OR g.artist_genre IS DISTINCT FROM l.artist_genre
