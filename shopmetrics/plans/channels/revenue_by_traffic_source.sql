-- Orders and revenue per traffic source of the order's session.
SELECT s.traffic_source, count(DISTINCT o.order_id)::BIGINT AS orders, sum(o.revenue)::DECIMAL(20,2) AS total_revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT session_id, traffic_source FROM shop_sessions) s ON o.session_id = s.session_id
GROUP BY s.traffic_source
