-- Order revenue per buyer acquisition channel.
WITH revenue AS (
  SELECT u.acquisition_channel, sum(o.revenue) AS total_revenue
  FROM (SELECT DISTINCT * FROM shop_orders) o
  JOIN (SELECT DISTINCT user_id, acquisition_channel FROM shop_users) u ON o.user_id = u.user_id
  GROUP BY u.acquisition_channel
)
SELECT acquisition_channel, total_revenue::DECIMAL(20,2) AS total_revenue FROM revenue
