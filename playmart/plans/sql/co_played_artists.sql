-- Artist pairs played in at least three common sessions.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
sa AS (SELECT DISTINCT user_id, session_id, artist_id FROM facts WHERE user_id IS NOT NULL AND session_id IS NOT NULL)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS sessions
FROM sa a JOIN sa b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.artist_id < b.artist_id
GROUP BY 1, 2 HAVING count(*) >= 3
