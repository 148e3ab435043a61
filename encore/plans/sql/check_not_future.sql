-- Fact rows later than 2024-12-20 00:00 UTC in Chicago wall time.
WITH fact AS ({{fact}})
SELECT listener_id, played_at_utc, played_at FROM fact
WHERE played_at > timezone('America/Chicago', timezone('UTC', TIMESTAMP '2024-12-20 00:00:00'))
