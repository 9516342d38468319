-- The 20 most frequent paths of three consecutive pages within a session,
-- after removing copies and same-second resends.
WITH kept AS (
    SELECT DISTINCT * FROM listen_events
    QUALIFY ts IS NULL OR ts = MIN(ts) OVER (
        PARTITION BY artist, auth, first_name, gender, item_in_session, last_name, length,
                     level, location, method, page, registration, session_id, song, status,
                     user_agent, user_id, ts // 1000)
), seq AS (
    SELECT DISTINCT session_id, user_id, ts, item_in_session, page
    FROM kept
    WHERE session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
), linked AS (
    SELECT session_id, user_id, page AS page_3,
           LAG(page, 1) OVER w AS page_2, LAG(page, 2) OVER w AS page_1
    FROM seq
    WINDOW w AS (PARTITION BY session_id, user_id
                 ORDER BY ts, item_in_session NULLS FIRST, page)
), counted AS (
    SELECT page_1, page_2, page_3, COUNT(*) AS occurrences,
           COUNT(DISTINCT (session_id, user_id)) AS sessions
    FROM linked
    WHERE page_1 IS NOT NULL
    GROUP BY page_1, page_2, page_3
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY occurrences DESC, page_1, page_2, page_3) AS INTEGER) AS rank,
       page_1, page_2, page_3, occurrences, sessions
FROM counted
ORDER BY rank
LIMIT 20
