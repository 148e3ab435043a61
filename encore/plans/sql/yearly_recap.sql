-- Per listener and local year: totals, top artist, song and genre, and the longest run of days.
WITH fact AS ({{fact}}),
t AS (
    SELECT listener_id, played_at_year, count(*) AS plays,
        CAST(sum(song_duration_ms) AS DOUBLE) / 60000.0 AS minutes,
        count(DISTINCT played_date) AS active_days
    FROM fact GROUP BY 1, 2
),
ta AS (
    SELECT listener_id, played_at_year, artist_name AS top_artist FROM (
        SELECT listener_id, played_at_year, artist_name,
            row_number() OVER (PARTITION BY listener_id, played_at_year
                ORDER BY count(*) DESC, artist_name ASC NULLS LAST, artist_id ASC NULLS LAST) AS r
        FROM fact GROUP BY listener_id, played_at_year, artist_name, artist_id
    ) WHERE r = 1
),
ts AS (
    SELECT listener_id, played_at_year, song_name AS top_song FROM (
        SELECT listener_id, played_at_year, song_name,
            row_number() OVER (PARTITION BY listener_id, played_at_year
                ORDER BY count(*) DESC, song_name ASC NULLS LAST, artist_name ASC NULLS LAST, track_id ASC NULLS LAST) AS r
        FROM fact GROUP BY listener_id, played_at_year, song_name, artist_name, track_id
    ) WHERE r = 1
),
tg AS (
    SELECT listener_id, played_at_year, artist_genre AS top_genre FROM (
        SELECT listener_id, played_at_year, artist_genre,
            row_number() OVER (PARTITION BY listener_id, played_at_year ORDER BY count(*) DESC, artist_genre ASC) AS r
        FROM fact WHERE artist_genre IS NOT NULL AND artist_genre <> ''
        GROUP BY listener_id, played_at_year, artist_genre
    ) WHERE r = 1
),
d AS (SELECT DISTINCT listener_id, played_at_year, played_date FROM fact),
g AS (
    SELECT listener_id, played_at_year,
        played_date - CAST(row_number() OVER (PARTITION BY listener_id, played_at_year ORDER BY played_date) AS INTEGER) AS grp
    FROM d
),
s AS (
    SELECT listener_id, played_at_year, max(n) AS longest_streak
    FROM (SELECT listener_id, played_at_year, grp, count(*) AS n FROM g GROUP BY 1, 2, 3)
    GROUP BY 1, 2
)
SELECT t.listener_id, t.played_at_year, t.plays, t.minutes, t.active_days, ta.top_artist, ts.top_song, tg.top_genre,
    s.longest_streak
FROM t
LEFT JOIN ta USING (listener_id, played_at_year)
LEFT JOIN ts USING (listener_id, played_at_year)
LEFT JOIN tg USING (listener_id, played_at_year)
LEFT JOIN s USING (listener_id, played_at_year)
