-- Users per month by the level of their last event that month.
WITH r AS (SELECT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS DATE) AS month, ts, level
           FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, month ORDER BY ts DESC, level ASC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT month, level AS last_level, count(*) AS users FROM last GROUP BY 1, 2
