-- Share of plays matched to the catalogue per month.
WITH p AS (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS DATE) AS month,
                  EXISTS (SELECT 1 FROM catalog_songs s WHERE s.title = e.song AND s.artist_name = e.artist) AS hit
           FROM listen_events e WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT month, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched, count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM p GROUP BY month
