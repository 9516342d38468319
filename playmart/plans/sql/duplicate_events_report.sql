-- Rows, distinct rows, extra copies and repeated rows per UTC day.
WITH c AS (SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, count(*) AS copies
           FROM listen_events GROUP BY artist, auth, first_name, gender, item_in_session, last_name, length, level, location, method, page, registration, session_id, song, status, ts, user_agent, user_id)
SELECT day, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, (sum(copies) - count(*))::BIGINT AS extra_copies,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM c GROUP BY day
