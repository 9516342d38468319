-- Plays per weekday (Sunday 0) and hour, with their share of all plays.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
)
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
FROM facts GROUP BY 1, 2
