-- Each user's runs of consecutive UTC days with at least one play.
WITH daily AS (
    SELECT user_id, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, count(*) AS plays
    FROM listen_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
    FROM daily
)
SELECT user_id, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(plays) AS BIGINT) AS plays
FROM runs GROUP BY user_id, run
