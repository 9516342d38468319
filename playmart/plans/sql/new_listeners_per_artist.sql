-- Users whose first play of an artist falls in each month.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
firsts AS (SELECT user_id, artist_id, min(start_time) AS first FROM facts GROUP BY user_id, artist_id)
SELECT artist_id, CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS new_listeners
FROM firsts GROUP BY 1, 2
