-- Each user's plays per day with a running total.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
daily AS (SELECT user_id, CAST(start_time AS DATE) AS day, count(*) AS plays FROM facts GROUP BY 1, 2)
SELECT user_id, day, plays,
       CAST(sum(plays) OVER (PARTITION BY user_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_plays
FROM daily
