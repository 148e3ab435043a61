-- Saved tracks from each listener's latest snapshot; a track listed twice keeps its highest page, then position.
WITH cand AS (
    SELECT i.*, s.snapshot_at
    FROM ({{saved_items}}) i
    JOIN ({{saved_snapshots}}) s ON s.listener_id = i.listener_id AND s.fetched_at_utc = i.fetched_at_utc AND s.is_latest
    WHERE i.track_id IS NOT NULL
)
SELECT listener_id, track_id, song_name, artist_name, album_name, added_at_utc, snapshot_at AS last_updated_datetime_utc
FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id, track_id ORDER BY page_no DESC, item_pos DESC) AS rn FROM cand
) WHERE rn = 1
