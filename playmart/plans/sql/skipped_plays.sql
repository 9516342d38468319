-- Per song as the client named it: plays, plays with a length that another
-- event of the session followed, and those whose next event came before the
-- length had passed. Copies and same-second resends are removed first.
WITH kept AS (
    SELECT DISTINCT * FROM listen_events
    QUALIFY ts IS NULL OR ts = MIN(ts) OVER (
        PARTITION BY artist, auth, first_name, gender, item_in_session, last_name, length,
                     level, location, method, page, registration, session_id, song, status,
                     user_agent, user_id, ts // 1000)
), seq AS (
    SELECT DISTINCT user_id, session_id, ts, item_in_session, page, song, artist, length
    FROM kept
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
), linked AS (
    SELECT *, LEAD(ts) OVER (
        PARTITION BY user_id, session_id
        ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST, song NULLS FIRST,
                 artist NULLS FIRST, length NULLS FIRST) AS next_ts
    FROM seq
), per_song AS (
    SELECT song, artist, COUNT(*) AS plays,
           COUNT(*) FILTER (WHERE next_ts IS NOT NULL AND length IS NOT NULL) AS timed_plays,
           COUNT(*) FILTER (WHERE next_ts IS NOT NULL AND next_ts - ts < length * 1000) AS skips
    FROM linked
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    GROUP BY song, artist
)
SELECT song, artist, plays, timed_plays, skips,
       CASE WHEN timed_plays > 0 THEN skips / timed_plays END AS skip_rate
FROM per_song
