-- Plays per listener and UTC day from 2024-11-01 to 2024-11-30.
SELECT listener_id, played_date_utc AS date, count(*) AS play_count
FROM play_log
WHERE played_date_utc BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
GROUP BY listener_id, played_date_utc
