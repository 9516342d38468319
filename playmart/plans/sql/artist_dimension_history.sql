-- Variants of artist records with the loads each unbroken run covers.
WITH d AS (SELECT loaded_on, row_number() OVER (ORDER BY loaded_on) AS n
           FROM (SELECT DISTINCT loaded_on FROM catalog_loads)),
v AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
             artist_latitude AS latitude, artist_longitude AS longitude, loaded_on, n
      FROM catalog_loads JOIN d USING (loaded_on)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY artist_id, name, location, latitude, longitude ORDER BY n) AS run
      FROM v)
SELECT artist_id, name, location, latitude, longitude, min(loaded_on) AS first_load, max(loaded_on) AS last_load,
       max(loaded_on) = (SELECT max(loaded_on) FROM catalog_loads) AS is_current
FROM r GROUP BY artist_id, name, location, latitude, longitude, run
