-- (user, song) pairs played more than five times.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
)
SELECT user_id, song_id, count(*) AS plays, min(start_time) AS first_play, max(start_time) AS last_play
FROM facts GROUP BY user_id, song_id HAVING count(*) > 5
