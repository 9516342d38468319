-- Users of each first-seen month active in each later month.
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS DATE) AS month
           FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort),
last AS (SELECT max(month) AS m FROM a),
grid AS (SELECT s.cohort, s.cohort_users, CAST(g.k AS INTEGER) AS months_after
         FROM sizes s, last, generate_series(0, datediff('month', s.cohort, last.m)) g(k)),
act AS (SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS months_after, count(*) AS n
        FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort, g.months_after, g.cohort_users, coalesce(act.n, 0) AS active_users
FROM grid g LEFT JOIN act USING (cohort, months_after)
