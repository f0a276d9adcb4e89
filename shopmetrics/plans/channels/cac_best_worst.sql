-- Cheapest and dearest channel.
WITH spend AS (
  SELECT channel AS acquisition_channel, sum(CASE WHEN isnan(cost) THEN NULL ELSE cost END) AS cost
  FROM (SELECT DISTINCT * FROM channel_spend) GROUP BY channel
), users_c AS (
  SELECT acquisition_channel, count(DISTINCT user_id) AS users FROM shop_users GROUP BY acquisition_channel
), cac AS (
  SELECT s.acquisition_channel, s.cost, u.users::BIGINT AS users, s.cost / NULLIF(u.users, 0) AS cac
  FROM spend s JOIN users_c u ON s.acquisition_channel = u.acquisition_channel
), report AS (
  SELECT c.*, CASE WHEN c.cac IS NOT NULL THEN dense_rank() OVER (ORDER BY c.cac ASC NULLS LAST) END::BIGINT AS cac_rank,
         r.total_revenue, r.total_revenue::DOUBLE - c.cost AS profit
  FROM cac c LEFT JOIN revenue r ON r.acquisition_channel = c.acquisition_channel
), marks AS (
  SELECT (SELECT acquisition_channel FROM cac WHERE cac IS NOT NULL ORDER BY cac ASC, acquisition_channel ASC LIMIT 1) AS best,
         (SELECT acquisition_channel FROM cac WHERE cac IS NOT NULL ORDER BY cac DESC, acquisition_channel DESC LIMIT 1) AS worst
)
SELECT m.best AS best_channel, (SELECT cac FROM cac WHERE acquisition_channel = m.best) AS best_cac,
       m.worst AS worst_channel, (SELECT cac FROM cac WHERE acquisition_channel = m.worst) AS worst_cac
FROM marks m
