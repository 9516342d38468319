-- NULLs in each required column of the rows each star build would write.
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
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS total_rows FROM users
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL), count(*) FROM songs
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), count(*) FROM artists
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL), count(*) FROM artists
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM facts
UNION ALL SELECT 'songplays', 'song_id', count(*) FILTER (WHERE song_id IS NULL), count(*) FROM facts
UNION ALL SELECT 'songplays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), count(*) FROM facts
UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL), count(*) FROM facts
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
UNION ALL SELECT 'time', 'hour', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
UNION ALL SELECT 'time', 'day', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
UNION ALL SELECT 'time', 'week', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
UNION ALL SELECT 'time', 'month', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
UNION ALL SELECT 'time', 'year', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
UNION ALL SELECT 'time', 'weekday', count(*) FILTER (WHERE start_time IS NULL), count(*) FROM facts
