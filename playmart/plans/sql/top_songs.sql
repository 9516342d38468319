-- Ten most played song ids with their smallest catalogue title and artist name.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
counted AS (SELECT song_id, count(*) AS plays FROM facts GROUP BY song_id),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, song_id ASC) AS INTEGER) AS rank FROM counted)
SELECT t.rank, t.song_id, t.plays, min(s.title) AS title, min(s.artist_name) AS artist_name
FROM top t LEFT JOIN catalog_songs s ON s.song_id = t.song_id
WHERE t.rank <= 10 GROUP BY t.rank, t.song_id, t.plays
