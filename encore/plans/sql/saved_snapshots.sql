-- Each (listener, fetched_at_utc) snapshot once, with its instant and the previous snapshot of the listener.
WITH s AS (
    SELECT DISTINCT listener_id, fetched_at_utc,
        CAST(timezone('UTC', TRY_CAST(fetched_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) AS snapshot_at
    FROM saved_pages
)
SELECT *,
    lag(fetched_at_utc) OVER w AS prev_fetched_at_utc,
    lag(snapshot_at) OVER w AS previous_at,
    row_number() OVER (PARTITION BY listener_id ORDER BY snapshot_at DESC NULLS LAST, fetched_at_utc DESC) = 1 AS is_latest
FROM s
WINDOW w AS (PARTITION BY listener_id ORDER BY snapshot_at ASC NULLS FIRST, fetched_at_utc)
