-- Top 20 (song_name, artist_name, track_id) per listener from 2024-11-01 to 2024-11-30.
SELECT listener_id, CAST(rnk AS INTEGER) AS rank, song_name, artist_name, track_id, play_count FROM (
    SELECT listener_id, song_name, artist_name, track_id, count(*) AS play_count,
        row_number() OVER (PARTITION BY listener_id
            ORDER BY count(*) DESC, song_name ASC NULLS LAST, artist_name ASC NULLS LAST, track_id ASC NULLS LAST) AS rnk
    FROM play_log
    WHERE played_date_utc BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
    GROUP BY listener_id, song_name, artist_name, track_id
) WHERE rnk <= 20
