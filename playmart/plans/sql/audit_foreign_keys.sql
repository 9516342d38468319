-- Fact references with no row in the built user, song or artist table.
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
SELECT 'user_id' AS reference, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n FROM prior_plays p
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id) GROUP BY 2
UNION ALL SELECT 'song_id', song_id, count(*) FROM prior_plays p
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = p.song_id) GROUP BY 2
UNION ALL SELECT 'artist_id', artist_id, count(*) FROM prior_plays p
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = p.artist_id) GROUP BY 2
