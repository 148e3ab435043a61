-- Yearly first-play-ordered track lists cut into batches of 100 'catalog:track:' URIs.
WITH fact AS ({{fact}}),
t AS (
    SELECT listener_id, played_at_year, track_id, min(played_at) AS first_played_at
    FROM fact
    WHERE track_id IS NOT NULL AND played_at_year IN (2022, 2023, 2024)
    GROUP BY listener_id, played_at_year, track_id
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, played_at_year ORDER BY first_played_at, track_id) AS position
    FROM t
)
SELECT listener_id, played_at_year, CAST((position - 1) // 100 + 1 AS INTEGER) AS batch_no,
    CAST(count(*) AS INTEGER) AS n_tracks,
    string_agg('catalog:track:' || track_id, ',' ORDER BY position) AS uris
FROM p
GROUP BY listener_id, played_at_year, (position - 1) // 100 + 1
