-- Plays, seconds, active days and first and last play per user.
SELECT user_id, count(*) AS plays, sum(length) AS seconds,
       count(DISTINCT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS active_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM listen_events WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY user_id
