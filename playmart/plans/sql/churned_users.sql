-- Users who cancelled, with plays before, level and days registered.
WITH c AS (SELECT * FROM (
    SELECT user_id, ts, level, registration,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, level NULLS LAST, registration NULLS FIRST) AS rn
    FROM listen_events WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1)
SELECT c.user_id, c.ts AS cancel_ts,
       (SELECT count(*) FROM listen_events e WHERE e.user_id = c.user_id AND e.page = 'NextSong' AND e.ts < c.ts) AS plays_before,
       c.level AS level_at_cancel,
       CAST(floor((c.ts - c.registration) / 86400000.0) AS INTEGER) AS days_registered
FROM c
