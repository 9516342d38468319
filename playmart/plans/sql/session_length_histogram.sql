-- Sessions by number of songs played, in buckets.
WITH s AS (SELECT session_id, user_id, count(*) FILTER (WHERE page = 'NextSong') AS p
           FROM listen_events WHERE session_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(CASE WHEN p < 10 THEN p WHEN p < 20 THEN 10 WHEN p < 50 THEN 20 ELSE 50 END AS INTEGER) AS bucket,
       count(*) AS sessions FROM s GROUP BY 1
