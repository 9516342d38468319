-- Monthly plays, listeners and sessions per level.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
)
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND session_id IS NOT NULL THEN (user_id, session_id) END) AS sessions
FROM facts GROUP BY 1, 2, 3
