-- For each artist, the 20 artists with the largest share of common listening days, out of pairs with at least two.
WITH days AS (SELECT DISTINCT listener_id, played_date, artist_id FROM ({{fact}}) WHERE artist_id IS NOT NULL),
heard AS (SELECT artist_id, count(*) AS n FROM days GROUP BY artist_id),
pairs AS (
    SELECT x.artist_id, y.artist_id AS related_artist_id, count(*) AS days_together
    FROM days x JOIN days y ON x.listener_id = y.listener_id AND x.played_date = y.played_date AND x.artist_id <> y.artist_id
    GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
    SELECT p.*, p.days_together / CAST(a.n + b.n - p.days_together AS DOUBLE) AS similarity,
        row_number() OVER (PARTITION BY p.artist_id ORDER BY similarity DESC, p.days_together DESC, p.related_artist_id) AS rank
    FROM pairs p JOIN heard a ON a.artist_id = p.artist_id JOIN heard b ON b.artist_id = p.related_artist_id
)
SELECT r.artist_id, CAST(r.rank AS INTEGER) AS rank, r.related_artist_id, g.artist_name AS related_artist_name, r.days_together, r.similarity
FROM ranked r LEFT JOIN artist_genres g ON g.artist_id = r.related_artist_id
WHERE r.rank <= 20
