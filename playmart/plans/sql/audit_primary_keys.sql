-- Primary-key values that repeat in the built dimensions and the stored facts.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE auth = 'Logged In'),
songs AS (SELECT song_id, title, artist_id, year, CAST(round_even(duration, 0) AS INTEGER) AS duration
          FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs)),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   artist_latitude AS latitude, artist_longitude AS longitude FROM catalog_songs)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songs', song_id, count(*) FROM songs WHERE song_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM artists WHERE artist_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM facts WHERE start_time IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songplays', CAST(songplay_id AS VARCHAR), count(*) FROM prior_plays WHERE songplay_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
