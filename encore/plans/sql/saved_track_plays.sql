-- Per saved track: all plays of it by the listener, plays since it was saved, and the last play.
SELECT s.listener_id, s.track_id, s.added_at_utc,
    count(p.played_at_utc) AS plays,
    count(p.played_at_utc) FILTER (WHERE p.played_at_utc >= s.added_at_utc) AS plays_since_added,
    max(p.played_at_utc) AS last_played_at
FROM ({{saved_tracks_refresh}}) s
LEFT JOIN play_log p ON p.listener_id = s.listener_id AND p.track_id = s.track_id
GROUP BY s.listener_id, s.track_id, s.added_at_utc
