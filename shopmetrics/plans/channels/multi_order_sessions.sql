-- Sessions holding more than one distinct order.
SELECT session_id, count(DISTINCT order_id)::BIGINT AS orders, sum(revenue)::DECIMAL(20,2) AS total_revenue
FROM (SELECT DISTINCT * FROM shop_orders) WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT order_id) > 1
