-- Changes of a user's level between consecutive events.
WITH r AS (SELECT DISTINCT user_id, ts, level FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
l AS (SELECT user_id, ts, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS from_level, level AS to_level FROM r)
SELECT * FROM l WHERE from_level IS NOT NULL AND from_level <> to_level
