-- Which listeners' weekly summaries may go out: those whose history passes every check.
WITH failed AS (
    SELECT listener_id, 'check_not_future' AS name FROM ({{check_not_future}})
    UNION SELECT listener_id, 'check_not_null' FROM ({{check_not_null}})
    UNION SELECT listener_id, 'check_positive_duration' FROM ({{check_positive_duration}})
    UNION SELECT listener_id, 'check_unique' FROM ({{check_unique}})
    UNION SELECT listener_id, 'most_listened' FROM ({{most_listened}}) WHERE song_name IS NULL OR artist_name IS NULL OR song_link IS NULL
    UNION SELECT listener_id, 'new_discoveries' FROM ({{new_discoveries}}) WHERE artist_id IS NULL
),
lists AS (SELECT listener_id, list(name ORDER BY name) AS names FROM failed GROUP BY listener_id)
SELECT w.listener_id, w.week_start, w.value AS plays, coalesce(l.names, CAST([] AS VARCHAR[])) AS failed_checks, l.names IS NULL AS released
FROM ({{weekly_summary}}) w LEFT JOIN lists l ON l.listener_id = w.listener_id
WHERE w.section = 'total' AND w.label = 'plays'
