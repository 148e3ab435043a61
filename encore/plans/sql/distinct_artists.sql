-- Distinct artist ids of the landed plays, flagged when the artist dimension has them.
SELECT d.artist_id, EXISTS (SELECT 1 FROM artist_genres g WHERE g.artist_id = d.artist_id) AS known
FROM (SELECT DISTINCT artist_id FROM ({{flatten_plays}}) WHERE artist_id IS NOT NULL) d
