-- Artist ids stored under two or more distinct names, names sorted by code point.
SELECT artist_id, list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names,
    count(*) AS plays
FROM play_log
WHERE artist_id IS NOT NULL
GROUP BY artist_id
HAVING count(DISTINCT artist_name) >= 2
