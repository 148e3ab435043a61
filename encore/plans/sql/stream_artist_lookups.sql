-- Final lookup queue: artists in landed plays that the dimension lacks, with first fetch, listeners and plays.
SELECT artist_id, min(last_updated_datetime_utc) AS first_seen_at, count(DISTINCT listener_id) AS listeners,
    count(DISTINCT (listener_id, played_at_utc)) AS plays
FROM ({{flatten_plays}}) f
WHERE artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artist_genres g WHERE g.artist_id = f.artist_id)
GROUP BY artist_id
