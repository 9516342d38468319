-- Paid plays per month and artist, with user-centric and pro-rata shares.
WITH f AS (
    SELECT DISTINCT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' AND e.level = 'paid'),
p AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id, count(*) AS n
      FROM f GROUP BY ALL),
u AS (SELECT month, user_id, sum(n) AS total FROM p GROUP BY ALL),
m AS (SELECT month, count(*) AS subscribers, sum(total) AS plays FROM u GROUP BY ALL)
SELECT p.month, p.artist_id, CAST(sum(p.n) AS BIGINT) AS plays, count(*) AS subscribers, sum(p.n / u.total) AS user_share,
       any_value(m.subscribers) * sum(p.n) / any_value(m.plays) AS play_share
FROM p JOIN u ON p.month IS NOT DISTINCT FROM u.month AND p.user_id IS NOT DISTINCT FROM u.user_id
JOIN m ON p.month IS NOT DISTINCT FROM m.month
GROUP BY p.month, p.artist_id
