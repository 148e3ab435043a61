-- Final live counts: distinct play times and latest fetch per listener and UTC day of the landed plays.
SELECT listener_id, played_date_utc, count(DISTINCT played_at_utc) AS plays, max(last_updated_datetime_utc) AS last_fetched_at
FROM ({{flatten_plays}})
GROUP BY listener_id, played_date_utc
