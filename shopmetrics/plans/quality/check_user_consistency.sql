-- Events and orders whose user differs from their session's user.
WITH pairs AS (
  SELECT DISTINCT session_id, user_id FROM shop_sessions WHERE session_id IS NOT NULL AND user_id IS NOT NULL
), ev AS (
  SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND session_id IN (SELECT session_id FROM pairs)
), od AS (
  SELECT DISTINCT * FROM shop_orders WHERE user_id IS NOT NULL AND session_id IN (SELECT session_id FROM pairs)
)
SELECT 'shop_events' AS source_table, count(*)::BIGINT AS rows_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.session_id = ev.session_id AND p.user_id = ev.user_id))::BIGINT AS mismatched_rows
FROM ev
UNION ALL
SELECT 'shop_orders', count(*)::BIGINT,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.session_id = od.session_id AND p.user_id = od.user_id))::BIGINT
FROM od
