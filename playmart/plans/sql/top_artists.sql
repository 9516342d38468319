-- Twenty artists with most plays, their listeners and smallest catalogue name.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
counted AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY artist_id),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, artist_id ASC) AS INTEGER) AS rank FROM counted)
SELECT t.rank, t.artist_id, min(s.artist_name) AS name, t.plays, t.listeners
FROM top t LEFT JOIN catalog_songs s ON s.artist_id = t.artist_id
WHERE t.rank <= 20 GROUP BY t.rank, t.artist_id, t.plays, t.listeners
