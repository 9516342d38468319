-- Songs whose set of records differs from the load before, sets as sorted lists.
WITH d AS (SELECT loaded_on, lag(loaded_on) OVER (ORDER BY loaded_on) AS before
           FROM (SELECT DISTINCT loaded_on FROM catalog_loads)),
s AS (SELECT loaded_on, song_id,
             list_sort(list(DISTINCT row(num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                                         artist_name, title, duration, year)::VARCHAR)) AS records,
             list_sort(list(DISTINCT row(num_songs)::VARCHAR)) AS c1, list_sort(list(DISTINCT row(artist_id)::VARCHAR)) AS c2,
             list_sort(list(DISTINCT row(artist_latitude)::VARCHAR)) AS c3,
             list_sort(list(DISTINCT row(artist_longitude)::VARCHAR)) AS c4,
             list_sort(list(DISTINCT row(artist_location)::VARCHAR)) AS c5,
             list_sort(list(DISTINCT row(artist_name)::VARCHAR)) AS c6, list_sort(list(DISTINCT row(title)::VARCHAR)) AS c7,
             list_sort(list(DISTINCT row(duration)::VARCHAR)) AS c8, list_sort(list(DISTINCT row(year)::VARCHAR)) AS c9
      FROM catalog_loads WHERE song_id IS NOT NULL GROUP BY loaded_on, song_id),
n AS (SELECT d.loaded_on AS at, s.* FROM d JOIN s ON s.loaded_on = d.loaded_on WHERE before IS NOT NULL),
o AS (SELECT d.loaded_on AS at, s.* FROM d JOIN s ON s.loaded_on = d.before)
SELECT coalesce(n.at, o.at) AS loaded_on, coalesce(n.song_id, o.song_id) AS song_id,
       CASE WHEN o.at IS NULL THEN 'added' WHEN n.at IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       CASE WHEN n.at IS NOT NULL AND o.at IS NOT NULL THEN concat_ws(',',
           CASE WHEN n.c1 <> o.c1 THEN 'num_songs' END, CASE WHEN n.c2 <> o.c2 THEN 'artist_id' END,
           CASE WHEN n.c3 <> o.c3 THEN 'artist_latitude' END, CASE WHEN n.c4 <> o.c4 THEN 'artist_longitude' END,
           CASE WHEN n.c5 <> o.c5 THEN 'artist_location' END, CASE WHEN n.c6 <> o.c6 THEN 'artist_name' END,
           CASE WHEN n.c7 <> o.c7 THEN 'title' END, CASE WHEN n.c8 <> o.c8 THEN 'duration' END,
           CASE WHEN n.c9 <> o.c9 THEN 'year' END) END AS changed_columns
FROM n FULL JOIN o ON n.at = o.at AND n.song_id = o.song_id
WHERE n.records IS DISTINCT FROM o.records
