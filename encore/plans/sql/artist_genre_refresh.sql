-- The artist dimension after merging lookups: stored rows kept, new artists from their earliest fetch, all stamped 2024-12-20.
WITH earliest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at ASC NULLS LAST, listener_id, page_no) AS rn
        FROM ({{fetched_artists}})
    ) WHERE rn = 1
)
SELECT artist_id, artist_name, artist_genre, TIMESTAMP '2024-12-20 00:00:00' AS last_updated_datetime_utc FROM artist_genres
UNION ALL
SELECT e.artist_id, e.artist_name, e.artist_genre, TIMESTAMP '2024-12-20 00:00:00'
FROM earliest e WHERE NOT EXISTS (SELECT 1 FROM artist_genres g WHERE g.artist_id = e.artist_id)
