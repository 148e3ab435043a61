-- Each play's genre at that time: from the latest lookup before it, else the stored artist, else the first later lookup.
WITH lookups AS (
    SELECT artist_id, fetched_at, artist_genre FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id, fetched_at ORDER BY listener_id, page_no) AS rn
        FROM ({{fetched_artists}}) WHERE fetched_at IS NOT NULL
    ) WHERE rn = 1
),
firsts AS (SELECT artist_id, min(fetched_at) AS fetched_at FROM lookups GROUP BY artist_id)
SELECT f.listener_id, f.played_at_utc, f.artist_id,
    CASE WHEN l.artist_id IS NOT NULL THEN l.artist_genre WHEN g.artist_id IS NOT NULL THEN g.artist_genre ELSE n.artist_genre END AS artist_genre,
    CASE WHEN l.artist_id IS NOT NULL THEN l.fetched_at WHEN g.artist_id IS NULL THEN n.fetched_at END AS genre_fetched_at
FROM ({{fact}}) f
ASOF LEFT JOIN lookups l ON l.artist_id = f.artist_id AND l.fetched_at <= f.played_at_utc
LEFT JOIN artist_genres g ON g.artist_id = f.artist_id
LEFT JOIN firsts s ON s.artist_id = f.artist_id
LEFT JOIN lookups n ON n.artist_id = s.artist_id AND n.fetched_at = s.fetched_at
