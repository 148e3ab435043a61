-- One typed play per item with a track and a parsable played_at, for every page row whose body is a JSON object.
WITH pages AS (
    SELECT listener_id, fetched_at_utc, page_no, body
    FROM play_pages
    WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
),
items AS (
    SELECT listener_id, fetched_at_utc, page_no, CAST(i AS INTEGER) AS item_pos,
        json_extract(body, '$.items[' || i || ']') AS item
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i FROM pages)
),
fields AS (
    SELECT *, regexp_replace(json_extract_string(item, '$.played_at'), '(\.\d{6})\d+', '\1') AS played_at_text
    FROM items
    WHERE coalesce(json_type(item, '$.track'), 'NULL') <> 'NULL'
)
SELECT
    listener_id,
    CAST(replace(replace(played_at_text, 'T', ' '), 'Z', '') AS TIMESTAMP) AS played_at_utc,
    CAST(substr(played_at_text, 1, 10) AS DATE) AS played_date_utc,
    json_extract_string(item, '$.track.name') AS song_name,
    json_extract_string(item, '$.track.album.artists[0].name') AS artist_name,
    TRY_CAST(json_extract(item, '$.track.duration_ms') AS INTEGER) AS song_duration_ms,
    json_extract_string(item, '$.track.external_urls.web') AS song_link,
    json_extract_string(item, '$.track.album.images[1].url') AS album_art_link,
    json_extract_string(item, '$.track.album.name') AS album_name,
    json_extract_string(item, '$.track.album.id') AS album_id,
    json_extract_string(item, '$.track.artists[0].id') AS artist_id,
    json_extract_string(item, '$.track.id') AS track_id,
    CAST(timezone('UTC', TRY_CAST(fetched_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) AS last_updated_datetime_utc,
    page_no,
    item_pos
FROM fields
WHERE regexp_matches(played_at_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$')
  AND TRY_CAST(replace(replace(played_at_text, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL
