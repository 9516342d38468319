-- Catalogue profile: NULLs and empty strings per column, then whole-table counts.
SELECT 'num_songs' AS column_name, count(*) FILTER (WHERE num_songs IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM catalog_songs
UNION ALL
SELECT 'artist_id' AS column_name, count(*) FILTER (WHERE artist_id IS NULL) AS nulls, count(*) FILTER (WHERE length(artist_id) = 0) AS empties FROM catalog_songs
UNION ALL
SELECT 'artist_latitude' AS column_name, count(*) FILTER (WHERE artist_latitude IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM catalog_songs
UNION ALL
SELECT 'artist_longitude' AS column_name, count(*) FILTER (WHERE artist_longitude IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM catalog_songs
UNION ALL
SELECT 'artist_location' AS column_name, count(*) FILTER (WHERE artist_location IS NULL) AS nulls, count(*) FILTER (WHERE length(artist_location) = 0) AS empties FROM catalog_songs
UNION ALL
SELECT 'artist_name' AS column_name, count(*) FILTER (WHERE artist_name IS NULL) AS nulls, count(*) FILTER (WHERE length(artist_name) = 0) AS empties FROM catalog_songs
UNION ALL
SELECT 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS nulls, count(*) FILTER (WHERE length(song_id) = 0) AS empties FROM catalog_songs
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS nulls, count(*) FILTER (WHERE length(title) = 0) AS empties FROM catalog_songs
UNION ALL
SELECT 'duration' AS column_name, count(*) FILTER (WHERE duration IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM catalog_songs
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM catalog_songs
UNION ALL SELECT '_rows', count(*), 0 FROM catalog_songs
UNION ALL SELECT '_distinct_rows', count(*), 0 FROM (SELECT DISTINCT * FROM catalog_songs)
UNION ALL SELECT '_year_zero', count(*) FILTER (WHERE year = 0), 0 FROM catalog_songs
UNION ALL SELECT '_repeated_song_ids', count(*), 0 FROM (
    SELECT song_id FROM (SELECT DISTINCT * FROM catalog_songs) WHERE song_id IS NOT NULL
    GROUP BY song_id HAVING count(*) > 1)
UNION ALL SELECT '_repeated_title_artist', count(*), 0 FROM (
    SELECT title, artist_name FROM catalog_songs WHERE title IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY title, artist_name HAVING count(DISTINCT song_id) > 1)
