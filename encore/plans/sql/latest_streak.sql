-- The run of consecutive listening dates holding each listener's latest date.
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
),
numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY streak_start) AS BIGINT) AS streak_group,
        max(streak_end) OVER (PARTITION BY listener_id) AS last_date
    FROM runs
)
SELECT listener_id, streak_group, streak_start, streak_end, streak_length
FROM numbered WHERE streak_end = last_date
