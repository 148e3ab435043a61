-- Plays per listener and UTC date in the play table, the landed pages and the archive.
WITH stored AS (SELECT DISTINCT listener_id, played_at_utc FROM play_log),
landed AS (SELECT DISTINCT listener_id, played_at_utc FROM ({{flatten_plays}})),
archived AS (SELECT DISTINCT listener_id, played_at_utc FROM ({{read_play_archive}}) WHERE played_at_utc IS NOT NULL),
every AS (SELECT * FROM stored UNION SELECT * FROM landed UNION SELECT * FROM archived),
marked AS (
    SELECT e.listener_id, CAST(e.played_at_utc AS DATE) AS play_date, s.listener_id IS NOT NULL AS s,
        l.listener_id IS NOT NULL AS l, a.listener_id IS NOT NULL AS a
    FROM every e
    LEFT JOIN stored s ON s.listener_id = e.listener_id AND s.played_at_utc = e.played_at_utc
    LEFT JOIN landed l ON l.listener_id = e.listener_id AND l.played_at_utc = e.played_at_utc
    LEFT JOIN archived a ON a.listener_id = e.listener_id AND a.played_at_utc = e.played_at_utc
)
SELECT listener_id, play_date, count(*) FILTER (s) AS stored, count(*) FILTER (l) AS landed, count(*) FILTER (a) AS archived,
    count(*) FILTER (NOT s) AS lost, count(*) FILTER (NOT s AND a) AS restorable, count(*) FILTER (NOT a) AS unarchived
FROM marked GROUP BY listener_id, play_date
