WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
touches AS (
  SELECT user_id, ts, event_id, event_type FROM known WHERE event_type <> 'purchase'
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC, event_type DESC) = 1
)
SELECT p.event_id, p.user_id, p.ts AS purchased_at, p.value, t.event_id AS touch_event_id, t.event_type AS touch_type, t.ts AS touched_at
FROM (SELECT * FROM known WHERE event_type = 'purchase') p ASOF LEFT JOIN touches t ON p.user_id = t.user_id AND p.ts > t.ts
