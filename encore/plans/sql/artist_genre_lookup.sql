-- Artists whose name contains 'velmaro' in any case, or whose id is exactly 'velmaro'.
SELECT artist_id, artist_name, artist_genre
FROM artist_genres
WHERE artist_name ILIKE '%velmaro%' ESCAPE '\' OR artist_id = 'velmaro'
