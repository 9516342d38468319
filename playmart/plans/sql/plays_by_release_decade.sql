-- Plays and distinct songs per release decade and level.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs),
one_song AS (
    SELECT song_id, year FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST, artist_id NULLS LAST,
                                     year NULLS LAST, CAST(round_even(duration, 0) AS INTEGER) NULLS LAST) AS rn
        FROM songs WHERE song_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(CASE WHEN s.year IS NULL OR s.year = 0 THEN NULL ELSE s.year - s.year % 10 END AS INTEGER) AS decade,
       f.level, count(*) AS plays, count(DISTINCT f.song_id) AS songs
FROM facts f LEFT JOIN one_song s ON f.song_id = s.song_id GROUP BY 1, 2
