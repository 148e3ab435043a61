-- Items of each saved-library page row (repeated page rows once) with snapshot instant, page and position.
WITH pages AS (
    SELECT DISTINCT listener_id, fetched_at_utc, page_no, body
    FROM saved_pages
    WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
)
SELECT listener_id, fetched_at_utc, page_no, CAST(i AS INTEGER) AS item_pos,
    json_extract_string(body, '$.items[' || i || '].track.id') AS track_id,
    json_extract_string(body, '$.items[' || i || '].track.name') AS song_name,
    json_extract_string(body, '$.items[' || i || '].track.artists[0].name') AS artist_name,
    json_extract_string(body, '$.items[' || i || '].track.album.name') AS album_name,
    CAST(timezone('UTC', TRY_CAST(json_extract_string(body, '$.items[' || i || '].added_at') AS TIMESTAMPTZ)) AS TIMESTAMP) AS added_at_utc
FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i FROM pages)
