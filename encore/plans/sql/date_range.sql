-- First and last stored play time per listener, listeners without plays included.
WITH ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_log)
SELECT i.listener_id, min(p.played_at_utc) AS min_date, max(p.played_at_utc) AS max_date
FROM ids i LEFT JOIN play_log p ON p.listener_id = i.listener_id
GROUP BY i.listener_id
