-- The 20 newest plays per listener from 2024-11-01 to 2024-11-30 whose artist name contains 'vel'.
SELECT listener_id, CAST(rnk AS INTEGER) AS rank, played_at_utc, played_date_utc, song_name, artist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc DESC) AS rnk
    FROM play_log
    WHERE played_date_utc BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
      AND artist_name ILIKE '%vel%' ESCAPE '\'
) WHERE rnk <= 20
