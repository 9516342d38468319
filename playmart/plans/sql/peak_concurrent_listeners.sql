-- Distinct users whose plays cover an instant, tried at every start of a play
-- and at each midnight: the number can only rise there.
WITH p AS (SELECT DISTINCT user_id, ts, ts + CAST(ceil(length) AS BIGINT) * 1000 AS ends FROM listen_events
           WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND length > 0),
t AS (SELECT ts FROM p UNION SELECT ts - ts % 86400000 FROM p),
c AS (SELECT t.ts, count(DISTINCT user_id) AS n
      FROM t LEFT JOIN p ON p.ts <= t.ts AND p.ends > t.ts GROUP BY t.ts),
r AS (SELECT *, row_number() OVER (PARTITION BY ts // 86400000 ORDER BY n DESC, ts) AS place FROM c)
SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, n AS peak, ts AS peak_ts FROM r WHERE place = 1
