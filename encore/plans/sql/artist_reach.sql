-- Plays, distinct listeners, first and last play per artist id over all history.
SELECT artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
    min(played_at_utc) AS first_played_at, max(played_at_utc) AS last_played_at
FROM play_log WHERE artist_id IS NOT NULL GROUP BY artist_id
