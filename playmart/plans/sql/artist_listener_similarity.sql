-- Artist pairs with at least three common listeners, with their Jaccard overlap.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
), ua AS (
    SELECT DISTINCT user_id, artist_id FROM facts WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
), la AS (
    SELECT artist_id, count(*) AS listeners FROM ua GROUP BY artist_id
), pairs AS (
    SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_listeners
    FROM ua a JOIN ua b ON a.user_id = b.user_id AND a.artist_id < b.artist_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.artist_a, p.artist_b, p.shared_listeners, x.listeners AS listeners_a, y.listeners AS listeners_b,
       p.shared_listeners / (x.listeners + y.listeners - p.shared_listeners) AS jaccard
FROM pairs p JOIN la x ON x.artist_id = p.artist_a JOIN la y ON y.artist_id = p.artist_b
