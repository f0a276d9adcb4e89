-- Purchases whose session has no order within an hour before or after.
SELECT DISTINCT event_id, session_id, user_id, product_id, event_timestamp
FROM shop_events e
WHERE event_type = 'purchase' AND NOT EXISTS (
  SELECT 1 FROM shop_orders o
  WHERE o.session_id = e.session_id AND o.order_timestamp BETWEEN e.event_timestamp - INTERVAL 1 HOUR AND e.event_timestamp + INTERVAL 1 HOUR
)
