-- Artist ids whose catalogue records disagree on name, location or coordinates.
WITH v AS (SELECT artist_id, count(*) AS variants FROM (
              SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
              FROM catalog_songs WHERE artist_id IS NOT NULL) GROUP BY artist_id HAVING count(*) > 1)
SELECT v.artist_id, v.variants, count(DISTINCT s.artist_name) AS names,
       count(DISTINCT s.artist_location) AS locations, count(DISTINCT s.song_id) AS songs
FROM v JOIN catalog_songs s ON s.artist_id = v.artist_id GROUP BY v.artist_id, v.variants
