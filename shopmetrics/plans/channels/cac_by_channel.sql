-- Spend, acquired users and cost per user for channels on both sides.
WITH spend AS (
  SELECT channel AS acquisition_channel, sum(CASE WHEN isnan(cost) THEN NULL ELSE cost END) AS cost
  FROM (SELECT DISTINCT * FROM channel_spend) GROUP BY channel
), users_c AS (
  SELECT acquisition_channel, count(DISTINCT user_id) AS users FROM shop_users GROUP BY acquisition_channel
), cac AS (
  SELECT s.acquisition_channel, s.cost, u.users::BIGINT AS users, s.cost / NULLIF(u.users, 0) AS cac
  FROM spend s JOIN users_c u ON s.acquisition_channel = u.acquisition_channel
)
SELECT * FROM cac
