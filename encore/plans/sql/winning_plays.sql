-- The winning landed play per (listener_id, played_at_utc): latest fetch, then lowest page, then lowest position.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY listener_id, played_at_utc
        ORDER BY last_updated_datetime_utc DESC NULLS LAST, page_no, item_pos) AS rn
    FROM ({{flatten_plays}})
) WHERE rn = 1
