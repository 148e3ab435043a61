-- Plays per item from 2024-12-09 to 2024-12-15, and in the seven days before.
WITH w AS (
    SELECT p.*, g.artist_genre, played_date_utc >= DATE '2024-12-09' AS now
    FROM play_log p LEFT JOIN artist_genres g ON g.artist_id = p.artist_id
    WHERE played_date_utc BETWEEN DATE '2024-12-02' AND DATE '2024-12-15'
),
items AS (
    SELECT listener_id, 'total' AS section, 'plays' AS item, 'plays' AS label, count(*) FILTER (now) AS value,
        count(*) FILTER (NOT now) AS previous_value FROM w GROUP BY listener_id
    UNION ALL
    SELECT listener_id, 'total', 'days', 'days', count(DISTINCT played_date_utc) FILTER (now),
        count(DISTINCT played_date_utc) FILTER (NOT now) FROM w GROUP BY listener_id
    UNION ALL
    SELECT listener_id, 'artist', artist_id, min(artist_name), count(*) FILTER (now), count(*) FILTER (NOT now)
    FROM w WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id
    UNION ALL
    SELECT listener_id, 'song', track_id, min(song_name), count(*) FILTER (now), count(*) FILTER (NOT now)
    FROM w WHERE track_id IS NOT NULL GROUP BY listener_id, track_id
    UNION ALL
    SELECT listener_id, 'genre', artist_genre, artist_genre, count(*) FILTER (now), count(*) FILTER (NOT now)
    FROM w WHERE artist_genre <> '' GROUP BY listener_id, artist_genre
)
SELECT listener_id, DATE '2024-12-09' AS week_start, section, item, label, value, previous_value,
    value - previous_value AS change
FROM items
