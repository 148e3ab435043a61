-- Artists first heard in the local month of 2024-12-18, with plays, last play and a week bucket.
WITH fact AS ({{fact}}),
cur AS (
    SELECT * FROM fact WHERE played_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
),
past AS (
    SELECT DISTINCT listener_id, artist_id FROM fact
    WHERE played_date < DATE '2024-12-01' AND artist_id IS NOT NULL
),
fresh AS (
    SELECT c.* FROM cur c
    WHERE c.artist_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM past p WHERE p.listener_id = c.listener_id AND p.artist_id = c.artist_id)
),
per_id AS (
    SELECT listener_id, artist_id, count(artist_id) AS times_listened, max(played_at) AS last_listened_time
    FROM fresh GROUP BY listener_id, artist_id
),
names AS (SELECT DISTINCT listener_id, artist_name, artist_id FROM fresh)
SELECT n.listener_id, n.artist_name, n.artist_id, p.times_listened, p.last_listened_time,
    CASE WHEN p.last_listened_time >= TIMESTAMP '2024-12-16 00:00:00' THEN p.last_listened_time
         ELSE CAST(CAST(p.last_listened_time AS DATE) - CAST((dayofweek(CAST(p.last_listened_time AS DATE)) + 6) % 7 AS INTEGER) + 6 AS TIMESTAMP)
    END AS current_week
FROM names n JOIN per_id p ON p.listener_id = n.listener_id AND p.artist_id IS NOT DISTINCT FROM n.artist_id
