-- Track ids added or removed between consecutive snapshots of each listener.
WITH snaps AS ({{saved_snapshots}}),
ids AS (SELECT DISTINCT listener_id, fetched_at_utc, track_id FROM ({{saved_items}}) WHERE track_id IS NOT NULL),
later AS (
    SELECT s.listener_id, s.snapshot_at, s.previous_at, i.track_id
    FROM snaps s JOIN ids i ON i.listener_id = s.listener_id AND i.fetched_at_utc = s.fetched_at_utc
    WHERE s.prev_fetched_at_utc IS NOT NULL
),
earlier AS (
    SELECT s.listener_id, s.snapshot_at, s.previous_at, i.track_id
    FROM snaps s JOIN ids i ON i.listener_id = s.listener_id AND i.fetched_at_utc = s.prev_fetched_at_utc
)
SELECT listener_id, snapshot_at, track_id, 'added' AS change, previous_at FROM later l
WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE e.listener_id = l.listener_id AND e.snapshot_at IS NOT DISTINCT FROM l.snapshot_at
                  AND e.previous_at IS NOT DISTINCT FROM l.previous_at AND e.track_id = l.track_id)
UNION ALL
SELECT listener_id, snapshot_at, track_id, 'removed', previous_at FROM earlier e
WHERE NOT EXISTS (SELECT 1 FROM later l WHERE l.listener_id = e.listener_id AND l.snapshot_at IS NOT DISTINCT FROM e.snapshot_at
                  AND l.previous_at IS NOT DISTINCT FROM e.previous_at AND l.track_id = e.track_id)
