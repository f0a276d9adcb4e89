-- Orders waiting for a dealer transfer per buyer state.
WITH base AS (
  SELECT DISTINCT order_id, user_id, session_id, order_timestamp, order_status, shipped_to_ffl, revenue FROM shop_orders
), clean AS (
  SELECT * FROM base WHERE order_id IN (SELECT order_id FROM base GROUP BY order_id HAVING count(*) = 1)
), latest AS (
  SELECT order_id, arg_max(order_status, (updated_at, order_status, shipped_to_ffl)) AS new_status,
         arg_max(shipped_to_ffl, (updated_at, order_status, shipped_to_ffl)) AS new_flag, max(updated_at) AS last_updated_at
  FROM (SELECT DISTINCT * FROM order_updates) GROUP BY order_id
), current AS (
  SELECT c.order_id, c.user_id, c.session_id, c.order_timestamp,
         CASE WHEN l.order_id IS NOT NULL THEN l.new_status ELSE c.order_status END AS order_status,
         coalesce(l.new_flag, c.shipped_to_ffl) AS shipped_to_ffl, c.revenue, l.last_updated_at
  FROM clean c LEFT JOIN latest l ON l.order_id = c.order_id
)
SELECT u.state, count(DISTINCT o.order_id)::BIGINT AS orders, sum(o.revenue)::DECIMAL(20,2) AS total_revenue,
       min(o.order_timestamp) AS oldest_order_at
FROM current o JOIN (SELECT DISTINCT user_id, state FROM shop_users) u ON o.user_id = u.user_id
WHERE o.order_status = 'pending_ffl'
GROUP BY 1
