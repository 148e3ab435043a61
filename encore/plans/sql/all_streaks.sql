-- Every run of consecutive listening dates per listener.
WITH fact AS ({{fact}}),
d AS (SELECT DISTINCT listener_id, played_date FROM fact),
g AS (
    SELECT listener_id, played_date,
        played_date - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY played_date) AS INTEGER) AS grp
    FROM d
),
runs AS (
    SELECT listener_id, min(played_date) AS streak_start, max(played_date) AS streak_end, count(*) AS streak_length
    FROM g GROUP BY listener_id, grp
)
SELECT
    listener_id,
    CAST(row_number() OVER (PARTITION BY listener_id ORDER BY streak_start) AS BIGINT) AS streak_group,
    streak_start,
    streak_end,
    streak_length,
    streak_end = max(streak_end) OVER (PARTITION BY listener_id) AS is_latest
FROM runs
