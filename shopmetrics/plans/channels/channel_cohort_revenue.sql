-- Revenue of each monthly signup cohort per channel against that month's spend.
WITH members AS (
  SELECT DISTINCT user_id, acquisition_channel, date_trunc('month', signup_date)::DATE AS signup_month
  FROM shop_users WHERE signup_date IS NOT NULL
), sizes AS (
  SELECT acquisition_channel, signup_month, count(DISTINCT user_id) AS users FROM members GROUP BY ALL
), revenue AS (
  SELECT m.acquisition_channel, m.signup_month, sum(o.revenue) AS revenue
  FROM (SELECT DISTINCT * FROM shop_orders) o JOIN members m ON o.user_id = m.user_id GROUP BY ALL
), spend AS (
  SELECT channel AS acquisition_channel, date_trunc('month', spend_date)::DATE AS signup_month,
         sum(CASE WHEN isnan(cost) THEN NULL ELSE cost END) AS cost
  FROM (SELECT DISTINCT * FROM channel_spend) GROUP BY 1, 2
)
SELECT s.acquisition_channel, s.signup_month, s.users::BIGINT AS users, r.revenue::DECIMAL(20,2) AS revenue, p.cost,
       r.revenue::DOUBLE / NULLIF(s.users, 0) AS revenue_per_user, r.revenue::DOUBLE / NULLIF(p.cost, 0) AS revenue_to_cost
FROM sizes s
LEFT JOIN revenue r ON r.acquisition_channel IS NOT DISTINCT FROM s.acquisition_channel AND r.signup_month = s.signup_month
LEFT JOIN spend p ON p.acquisition_channel = s.acquisition_channel AND p.signup_month = s.signup_month
