-- Each winning landed play classified against play_log, with the merge columns that would change.
WITH w AS ({{winning_plays}}),
j AS (
    SELECT w.listener_id, w.played_at_utc, p.listener_id IS NOT NULL AS stored,
        list_filter([
            CASE WHEN w.song_name IS DISTINCT FROM p.song_name THEN 'song_name' END,
            CASE WHEN w.artist_name IS DISTINCT FROM p.artist_name THEN 'artist_name' END,
            CASE WHEN w.song_duration_ms IS DISTINCT FROM p.song_duration_ms THEN 'song_duration_ms' END,
            CASE WHEN w.song_link IS DISTINCT FROM p.song_link THEN 'song_link' END,
            CASE WHEN w.album_art_link IS DISTINCT FROM p.album_art_link THEN 'album_art_link' END,
            CASE WHEN w.album_name IS DISTINCT FROM p.album_name THEN 'album_name' END,
            CASE WHEN w.album_id IS DISTINCT FROM p.album_id THEN 'album_id' END,
            CASE WHEN w.artist_id IS DISTINCT FROM p.artist_id THEN 'artist_id' END,
            CASE WHEN w.track_id IS DISTINCT FROM p.track_id THEN 'track_id' END
        ], lambda x: x IS NOT NULL) AS diffs
    FROM w LEFT JOIN play_log p ON p.listener_id = w.listener_id AND p.played_at_utc = w.played_at_utc
)
SELECT listener_id, played_at_utc,
    CASE WHEN NOT stored THEN 'insert' WHEN len(diffs) > 0 THEN 'update' ELSE 'same' END AS action,
    CASE WHEN stored THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
