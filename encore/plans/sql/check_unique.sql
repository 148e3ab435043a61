-- Local play times occurring more than once per listener in the fact.
WITH fact AS ({{fact}})
SELECT listener_id, played_at, count(*) AS n
FROM fact WHERE played_at IS NOT NULL
GROUP BY listener_id, played_at HAVING count(*) > 1
