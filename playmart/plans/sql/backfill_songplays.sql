-- Facts whose first matching catalogue load came after the day of the play.
-- Their unique ids are left out, as the values are free.
WITH f AS (
    SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(e.ts / 1000) AS BIGINT)) AS start_time,
           e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent,
           min(s.loaded_on) AS matched_on
    FROM listen_events e JOIN catalog_loads s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong' GROUP BY ALL)
SELECT * FROM f WHERE matched_on > CAST(start_time AS DATE)
