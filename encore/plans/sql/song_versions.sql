-- Tracks with the same artist and title (up to a guest or a release note) are versions of one song.
WITH p AS (SELECT * FROM play_log WHERE track_id IS NOT NULL),
named AS (
    SELECT track_id, artist_id, lower(song_name) AS name FROM p WHERE artist_id IS NOT NULL AND song_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY played_at_utc DESC, listener_id) = 1
),
titled AS (SELECT *, trim(regexp_split_to_array(name, ' \(feat\. | - ')[1], ' ') AS cut FROM named),
tracks AS (
    SELECT t.track_id, t.plays, n.artist_id, CASE WHEN n.cut = '' THEN n.name ELSE n.cut END AS title,
        CASE WHEN n.track_id IS NULL THEN t.track_id END AS alone
    FROM (SELECT track_id, count(*) AS plays FROM p GROUP BY track_id) t LEFT JOIN titled n ON n.track_id = t.track_id
),
songs AS (
    SELECT *, first_value(track_id) OVER (s ORDER BY plays DESC, track_id) AS song_id,
        count(*) OVER s AS versions, CAST(sum(plays) OVER s AS BIGINT) AS song_plays
    FROM tracks WINDOW s AS (PARTITION BY artist_id, title, alone)
),
audience AS (
    SELECT song_id, count(DISTINCT listener_id) AS song_listeners FROM p JOIN songs USING (track_id) GROUP BY song_id
)
SELECT track_id, song_id, versions, plays, song_plays, song_listeners FROM songs JOIN audience USING (song_id)
