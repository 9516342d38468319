-- Events without exact copies and without resends later in the same second.
SELECT DISTINCT * FROM listen_events e
WHERE e.ts IS NULL OR NOT EXISTS (
    SELECT 1 FROM listen_events o
    WHERE o.ts IS NOT NULL AND o.ts < e.ts AND o.ts // 1000 = e.ts // 1000
      AND o.artist IS NOT DISTINCT FROM e.artist AND o.auth IS NOT DISTINCT FROM e.auth
      AND o.first_name IS NOT DISTINCT FROM e.first_name AND o.gender IS NOT DISTINCT FROM e.gender
      AND o.item_in_session IS NOT DISTINCT FROM e.item_in_session AND o.last_name IS NOT DISTINCT FROM e.last_name
      AND o.length IS NOT DISTINCT FROM e.length AND o.level IS NOT DISTINCT FROM e.level
      AND o.location IS NOT DISTINCT FROM e.location AND o.method IS NOT DISTINCT FROM e.method
      AND o.page IS NOT DISTINCT FROM e.page AND o.registration IS NOT DISTINCT FROM e.registration
      AND o.session_id IS NOT DISTINCT FROM e.session_id AND o.song IS NOT DISTINCT FROM e.song
      AND o.status IS NOT DISTINCT FROM e.status AND o.user_agent IS NOT DISTINCT FROM e.user_agent
      AND o.user_id IS NOT DISTINCT FROM e.user_id)
