-- Orders and revenue per channel and stored order status.
SELECT u.acquisition_channel, o.order_status, count(DISTINCT o.order_id)::BIGINT AS orders,
       sum(o.revenue)::DECIMAL(20,2) AS total_revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT user_id, acquisition_channel FROM shop_users) u ON o.user_id = u.user_id
GROUP BY 1, 2
