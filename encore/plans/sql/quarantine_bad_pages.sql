-- Landed page rows that cannot be loaded, with the reason.
WITH all_pages AS (
    SELECT 'play_pages' AS table_name, listener_id, fetched_at_utc, page_no, body, 'items' AS required FROM play_pages
    UNION ALL SELECT 'artist_pages', listener_id, fetched_at_utc, page_no, body, 'id' FROM artist_pages
    UNION ALL SELECT 'saved_pages', listener_id, fetched_at_utc, page_no, body, 'items' FROM saved_pages
),
objects AS (
    SELECT table_name, listener_id, fetched_at_utc, page_no, required, obj, obj IS NOT NULL AS is_object
    FROM (
        SELECT *, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj
        FROM all_pages
    )
),
checked AS (
    SELECT *,
        CASE WHEN is_object THEN list_contains(json_keys(obj), 'error') END AS has_error,
        CASE WHEN is_object THEN
            CASE WHEN required = 'items' THEN coalesce(json_type(obj, '$.items'), 'MISSING') <> 'ARRAY'
                 ELSE coalesce(json_type(obj, '$.id'), 'NULL') = 'NULL' END
        END AS missing
    FROM objects
)
SELECT table_name, listener_id, fetched_at_utc, page_no,
    CASE WHEN NOT is_object THEN 'unparseable' WHEN has_error THEN 'error' ELSE 'missing_field' END AS reason
FROM checked
WHERE NOT is_object OR has_error OR missing
