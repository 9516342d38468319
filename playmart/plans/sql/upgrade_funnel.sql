-- Monthly upgrade-page visitors, submitters and converted users.
WITH r AS (SELECT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS DATE) AS month, page, ts FROM listen_events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND page IN ('Upgrade', 'Submit Upgrade')),
u AS (SELECT month, user_id, min(ts) FILTER (WHERE page = 'Upgrade') AS v, max(ts) FILTER (WHERE page = 'Submit Upgrade') AS s
      FROM r GROUP BY 1, 2)
SELECT month, count(v) AS visited, count(s) AS submitted, count(*) FILTER (WHERE s >= v) AS converted
FROM u GROUP BY month
