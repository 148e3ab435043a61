-- Artist ids in stored plays without an artist dimension row.
SELECT p.artist_id, min(p.artist_name) AS artist_name, count(*) AS plays,
    count(DISTINCT p.listener_id) AS listeners, max(p.played_at_utc) AS last_played_at
FROM play_log p
WHERE p.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artist_genres g WHERE g.artist_id = p.artist_id)
GROUP BY p.artist_id
