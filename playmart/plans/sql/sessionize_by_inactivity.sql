-- Visits per user split by thirty minutes without events.
WITH r AS (SELECT user_id, ts, page = 'NextSong' AS is_play FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS s FROM r),
n AS (SELECT *, CAST(sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS INTEGER) AS visit_no FROM g)
SELECT user_id, visit_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (WHERE is_play) AS plays FROM n GROUP BY 1, 2
