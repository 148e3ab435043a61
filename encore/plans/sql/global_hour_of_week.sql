-- All listeners: plays, listeners and minutes per local weekday and hour.
WITH fact AS ({{fact}})
SELECT
    CASE trim(played_at_day_of_week)
        WHEN 'Sunday' THEN '0_Sun' WHEN 'Monday' THEN '1_Mon' WHEN 'Tuesday' THEN '2_Tue'
        WHEN 'Wednesday' THEN '3_Wed' WHEN 'Thursday' THEN '4_Thu' WHEN 'Friday' THEN '5_Fri'
        WHEN 'Saturday' THEN '6_Sat'
    END AS day_num,
    played_at_hour,
    count(*) AS plays,
    count(DISTINCT listener_id) AS listeners,
    CAST(sum(song_duration_ms) AS DOUBLE) / 60000.0 AS song_duration_mins
FROM fact
GROUP BY 1, 2
