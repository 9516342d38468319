-- Active users, events and players per UTC day.
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, count(DISTINCT user_id) AS active_users, count(*) AS events,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN user_id END) AS players
FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
