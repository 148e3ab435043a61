-- Per listener the latest stored play, or 90 days before 2024-12-20 when there is none, and epoch ms floored to seconds.
WITH ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_log),
c AS (
    SELECT i.listener_id,
        coalesce(max(p.played_at_utc), TIMESTAMP '2024-12-20 00:00:00' - INTERVAL 90 DAY) AS cursor_ts
    FROM ids i LEFT JOIN play_log p ON p.listener_id = i.listener_id
    GROUP BY i.listener_id
)
SELECT listener_id, cursor_ts, CAST(epoch(date_trunc('second', cursor_ts)) AS BIGINT) * 1000 AS cursor_ms FROM c
