-- Played songs with no exact catalogue match, and whether a folded match exists.
WITH p AS (SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
           FROM listen_events WHERE page = 'NextSong' GROUP BY song, artist)
SELECT p.song, p.artist, p.plays, p.listeners,
       EXISTS (SELECT 1 FROM catalog_songs s WHERE lower(trim(s.title)) = lower(trim(p.song))
                                             AND lower(trim(s.artist_name)) = lower(trim(p.artist))) AS case_match
FROM p WHERE NOT EXISTS (SELECT 1 FROM catalog_songs s WHERE s.title = p.song AND s.artist_name = p.artist)
