-- Rows of every table with personal data, and those of the listener with the least id.
WITH gone AS (SELECT min(listener_id) AS id FROM listeners),
rows AS (
    SELECT 'listeners' AS table_name, listener_id FROM listeners
    UNION ALL SELECT 'play_log' AS table_name, listener_id FROM play_log
    UNION ALL SELECT 'excluded_plays' AS table_name, listener_id FROM excluded_plays
    UNION ALL SELECT 'play_pages' AS table_name, listener_id FROM play_pages
    UNION ALL SELECT 'artist_pages' AS table_name, listener_id FROM artist_pages
    UNION ALL SELECT 'saved_pages' AS table_name, listener_id FROM saved_pages
    UNION ALL SELECT 'play_archive' AS table_name, listener_id FROM play_archive
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (listener_id = id) AS rows_removed,
    count(*) FILTER (listener_id IS DISTINCT FROM id) AS rows_after
FROM rows, gone GROUP BY table_name
