-- Song ids linked by a shared title and artist name, followed step by step.
WITH RECURSIVE l AS (
    SELECT DISTINCT a.song_id AS a, b.song_id AS b
    FROM catalog_songs a JOIN catalog_songs b ON a.title = b.title AND a.artist_name = b.artist_name
    WHERE a.song_id IS NOT NULL AND b.song_id IS NOT NULL),
r AS (SELECT DISTINCT song_id AS a, song_id AS b FROM catalog_songs WHERE song_id IS NOT NULL
      UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS song_id, min(b) AS canonical_song_id, count(*) AS group_size FROM r GROUP BY a
