-- Plays for every grouping set of fact level and user gender.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE auth = 'Logged In'),
one_user AS (
    SELECT user_id, gender FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_name NULLS LAST, last_name NULLS LAST,
                                     gender NULLS LAST, level NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT f.level, u.gender, CAST(GROUPING(f.level, u.gender) AS INTEGER) AS grouping_id, count(*) AS plays
FROM facts f LEFT JOIN one_user u ON f.user_id = u.user_id
GROUP BY CUBE (f.level, u.gender)
