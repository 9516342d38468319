-- Distinct catalogue songs, with duration rounded to whole seconds after the distinct.
SELECT song_id, title, artist_id, year, CAST(round_even(duration, 0) AS INTEGER) AS duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs)
