-- The 100 most played artist ids across listeners from 2024-11-01 to 2024-11-30.
SELECT CAST(rnk AS INTEGER) AS rank, artist_id, artist_name, plays, listeners FROM (
    SELECT artist_id, min(artist_name) AS artist_name, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
        row_number() OVER (ORDER BY count(*) DESC, artist_id ASC) AS rnk
    FROM play_log
    WHERE played_date_utc BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' AND artist_id IS NOT NULL
    GROUP BY artist_id
) WHERE rnk <= 100
