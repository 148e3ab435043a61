-- Top 20 (artist_name, artist_id) per listener from 2024-11-01 to 2024-11-30.
SELECT listener_id, CAST(rnk AS INTEGER) AS rank, artist_name, artist_id, play_count, days_played FROM (
    SELECT listener_id, artist_name, artist_id, count(*) AS play_count,
        count(DISTINCT played_date_utc) AS days_played,
        row_number() OVER (PARTITION BY listener_id
            ORDER BY count(*) DESC, artist_name ASC NULLS LAST, artist_id ASC NULLS LAST) AS rnk
    FROM play_log
    WHERE played_date_utc BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
    GROUP BY listener_id, artist_name, artist_id
) WHERE rnk <= 20
