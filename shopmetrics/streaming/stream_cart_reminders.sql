-- Visits of a session, half an hour or more apart, that fill a cart and buy nothing.
WITH gap AS (
  SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER w >= INTERVAL 30 MINUTE, true) AS begins
  FROM shop_events WHERE session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp)
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY session_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS visit FROM gap
)
SELECT session_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS last_event_at,
       max(event_timestamp) + INTERVAL 30 MINUTE AS due_at,
       coalesce(list_sort(list(DISTINCT product_id) FILTER (event_type = 'add_to_cart' AND product_id IS NOT NULL)), []) AS products
FROM numbered
GROUP BY session_id, visit
HAVING bool_or(event_type = 'add_to_cart') AND NOT bool_or(coalesce(event_type = 'purchase', false))
