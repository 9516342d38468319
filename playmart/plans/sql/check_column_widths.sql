-- Strings wider than their declared width in UTF-8 bytes, per table and column.
WITH facts AS (
    SELECT DISTINCT
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM listen_events e
    JOIN catalog_songs s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE auth = 'Logged In'),
songs AS (SELECT song_id, title, artist_id, year, CAST(round_even(duration, 0) AS INTEGER) AS duration
          FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs)),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   artist_latitude AS latitude, artist_longitude AS longitude FROM catalog_songs)
SELECT 'staging_events' AS table_name, 'artist' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(artist) > 256) AS too_wide, CAST(max(strlen(artist)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'auth' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(auth) > 256) AS too_wide, CAST(max(strlen(auth)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'first_name' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(first_name) > 256) AS too_wide, CAST(max(strlen(first_name)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'gender' AS column_name, 1 AS width, count(*) FILTER (WHERE strlen(gender) > 1) AS too_wide, CAST(max(strlen(gender)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'last_name' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(last_name) > 256) AS too_wide, CAST(max(strlen(last_name)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'level' AS column_name, 5 AS width, count(*) FILTER (WHERE strlen(level) > 5) AS too_wide, CAST(max(strlen(level)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'location' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(location) > 256) AS too_wide, CAST(max(strlen(location)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'method' AS column_name, 5 AS width, count(*) FILTER (WHERE strlen(method) > 5) AS too_wide, CAST(max(strlen(method)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'page' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(page) > 256) AS too_wide, CAST(max(strlen(page)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'song' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(song) > 256) AS too_wide, CAST(max(strlen(song)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_events' AS table_name, 'user_agent' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(user_agent) > 256) AS too_wide, CAST(max(strlen(user_agent)) AS INTEGER) AS max_bytes FROM listen_events
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_id' AS column_name, 25 AS width, count(*) FILTER (WHERE strlen(artist_id) > 25) AS too_wide, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM catalog_songs
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_location' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(artist_location) > 256) AS too_wide, CAST(max(strlen(artist_location)) AS INTEGER) AS max_bytes FROM catalog_songs
UNION ALL
SELECT 'staging_songs' AS table_name, 'artist_name' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(artist_name) > 256) AS too_wide, CAST(max(strlen(artist_name)) AS INTEGER) AS max_bytes FROM catalog_songs
UNION ALL
SELECT 'staging_songs' AS table_name, 'song_id' AS column_name, 25 AS width, count(*) FILTER (WHERE strlen(song_id) > 25) AS too_wide, CAST(max(strlen(song_id)) AS INTEGER) AS max_bytes FROM catalog_songs
UNION ALL
SELECT 'staging_songs' AS table_name, 'title' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(title) > 256) AS too_wide, CAST(max(strlen(title)) AS INTEGER) AS max_bytes FROM catalog_songs
UNION ALL
SELECT 'users' AS table_name, 'first_name' AS column_name, 25 AS width, count(*) FILTER (WHERE strlen(first_name) > 25) AS too_wide, CAST(max(strlen(first_name)) AS INTEGER) AS max_bytes FROM users
UNION ALL
SELECT 'users' AS table_name, 'last_name' AS column_name, 25 AS width, count(*) FILTER (WHERE strlen(last_name) > 25) AS too_wide, CAST(max(strlen(last_name)) AS INTEGER) AS max_bytes FROM users
UNION ALL
SELECT 'users' AS table_name, 'gender' AS column_name, 2 AS width, count(*) FILTER (WHERE strlen(gender) > 2) AS too_wide, CAST(max(strlen(gender)) AS INTEGER) AS max_bytes FROM users
UNION ALL
SELECT 'users' AS table_name, 'level' AS column_name, 10 AS width, count(*) FILTER (WHERE strlen(level) > 10) AS too_wide, CAST(max(strlen(level)) AS INTEGER) AS max_bytes FROM users
UNION ALL
SELECT 'songs' AS table_name, 'song_id' AS column_name, 25 AS width, count(*) FILTER (WHERE strlen(song_id) > 25) AS too_wide, CAST(max(strlen(song_id)) AS INTEGER) AS max_bytes FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'title' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(title) > 255) AS too_wide, CAST(max(strlen(title)) AS INTEGER) AS max_bytes FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'artist_id' AS column_name, 25 AS width, count(*) FILTER (WHERE strlen(artist_id) > 25) AS too_wide, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM songs
UNION ALL
SELECT 'artists' AS table_name, 'artist_id' AS column_name, 25 AS width, count(*) FILTER (WHERE strlen(artist_id) > 25) AS too_wide, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM artists
UNION ALL
SELECT 'artists' AS table_name, 'name' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(name) > 256) AS too_wide, CAST(max(strlen(name)) AS INTEGER) AS max_bytes FROM artists
UNION ALL
SELECT 'artists' AS table_name, 'location' AS column_name, 255 AS width, count(*) FILTER (WHERE strlen(location) > 255) AS too_wide, CAST(max(strlen(location)) AS INTEGER) AS max_bytes FROM artists
UNION ALL
SELECT 'songplays' AS table_name, 'level' AS column_name, 10 AS width, count(*) FILTER (WHERE strlen(level) > 10) AS too_wide, CAST(max(strlen(level)) AS INTEGER) AS max_bytes FROM facts
UNION ALL
SELECT 'songplays' AS table_name, 'song_id' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(song_id) > 256) AS too_wide, CAST(max(strlen(song_id)) AS INTEGER) AS max_bytes FROM facts
UNION ALL
SELECT 'songplays' AS table_name, 'artist_id' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(artist_id) > 256) AS too_wide, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM facts
UNION ALL
SELECT 'songplays' AS table_name, 'location' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(location) > 256) AS too_wide, CAST(max(strlen(location)) AS INTEGER) AS max_bytes FROM facts
UNION ALL
SELECT 'songplays' AS table_name, 'user_agent' AS column_name, 256 AS width, count(*) FILTER (WHERE strlen(user_agent) > 256) AS too_wide, CAST(max(strlen(user_agent)) AS INTEGER) AS max_bytes FROM facts
