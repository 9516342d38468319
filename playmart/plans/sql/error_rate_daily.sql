-- Events, errors, redirects and error rate per UTC day and page.
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, page, count(*) AS events,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_rate
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1, 2
