-- Artist lookups whose body is a JSON object with a non-null id: id, name, first genre and fetch instant.
SELECT listener_id, page_no, fetched_at_utc,
    CAST(timezone('UTC', TRY_CAST(fetched_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) AS fetched_at,
    json_extract_string(body, '$.id') AS artist_id,
    json_extract_string(body, '$.name') AS artist_name,
    json_extract_string(body, '$.genres[0]') AS artist_genre
FROM (SELECT * FROM artist_pages WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')
WHERE json_extract_string(body, '$.id') IS NOT NULL
