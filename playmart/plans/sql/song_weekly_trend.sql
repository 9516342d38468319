-- Plays per song and Monday-start week, beside the calendar week before.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
), weekly AS (
    SELECT song_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays
    FROM facts WHERE song_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.song_id, w.week_start, w.plays, coalesce(p.plays, 0) AS prev_week_plays,
       w.plays - coalesce(p.plays, 0) AS change
FROM weekly w LEFT JOIN weekly p ON p.song_id = w.song_id AND p.week_start + 7 = w.week_start
