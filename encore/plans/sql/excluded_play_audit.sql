-- Per flagged key: number of flags, whether it names a stored play, first flag time.
SELECT e.listener_id, e.played_at_utc, count(*) AS flags,
    EXISTS (SELECT 1 FROM play_log p WHERE p.listener_id = e.listener_id AND p.played_at_utc = e.played_at_utc) AS matched,
    min(e.flagged_at_utc) AS first_flagged_at
FROM excluded_plays e
GROUP BY e.listener_id, e.played_at_utc
