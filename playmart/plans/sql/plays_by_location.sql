-- Plays, listeners and paid share per stored location.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
)
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM facts GROUP BY location
