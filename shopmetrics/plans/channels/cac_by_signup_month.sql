-- Monthly acquisition cost per channel.
WITH spend AS (
  SELECT channel AS acquisition_channel, date_trunc('month', spend_date)::DATE AS signup_month,
         sum(CASE WHEN isnan(cost) THEN NULL ELSE cost END) AS cost
  FROM (SELECT DISTINCT * FROM channel_spend) GROUP BY 1, 2
), users_m AS (
  SELECT acquisition_channel, date_trunc('month', signup_date)::DATE AS signup_month, count(DISTINCT user_id) AS users
  FROM shop_users WHERE signup_date IS NOT NULL GROUP BY 1, 2
)
SELECT u.acquisition_channel, u.signup_month, u.users::BIGINT AS users, s.cost, s.cost / NULLIF(u.users, 0) AS cac
FROM users_m u JOIN spend s ON s.acquisition_channel = u.acquisition_channel AND s.signup_month = u.signup_month
