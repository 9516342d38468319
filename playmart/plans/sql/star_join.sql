-- Each fact with its user, song, artist and time dimension rows (one per key).
-- Its unique id is left out, as its value is free.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'),
users AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_name NULLS LAST,
              last_name NULLS LAST, gender NULLS LAST, level NULLS LAST) AS rn
          FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE auth = 'Logged In')
          WHERE user_id IS NOT NULL) WHERE rn = 1),
songs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST,
              artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
          FROM (SELECT song_id, title, artist_id, year, CAST(round_even(duration, 0) AS INTEGER) AS duration
                FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs))
          WHERE song_id IS NOT NULL) WHERE rn = 1),
artists AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name NULLS LAST,
              artist_location NULLS LAST, artist_latitude NULLS LAST, artist_longitude NULLS LAST) AS rn
          FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM catalog_songs)
          WHERE artist_id IS NOT NULL) WHERE rn = 1)
SELECT f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id, f.location, f.user_agent,
       u.first_name AS user_first_name, u.last_name AS user_last_name, u.gender AS user_gender,
       s.title AS song_title, s.year AS song_year, s.duration AS song_duration,
       a.artist_name AS artist_name, a.artist_location AS artist_location,
       CAST(weekofyear(f.start_time) AS SMALLINT) AS time_week, CAST(dayofweek(f.start_time) AS SMALLINT) AS time_weekday
FROM facts f
LEFT JOIN users u ON f.user_id = u.user_id
LEFT JOIN songs s ON f.song_id = s.song_id
LEFT JOIN artists a ON f.artist_id = a.artist_id
