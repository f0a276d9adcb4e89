-- Users at risk and ordering per day since assignment, with the share still waiting.
WITH last_day AS (
  SELECT max(order_timestamp)::DATE AS stop FROM shop_orders
), member AS (
  SELECT user_id, any_value(variant) AS variant, min(assignment_date) AS since
  FROM experiment_assignments
  WHERE experiment_name = 'ffl_checkout_banner' AND variant IN ('control', 'treatment')
  GROUP BY user_id HAVING count(DISTINCT variant) = 1 AND min(assignment_date) <= (SELECT stop FROM last_day)
), watched AS (
  SELECT m.user_id, m.variant, min(o.order_timestamp::DATE) FILTER (o.order_timestamp::DATE >= since) AS ordered,
         coalesce(ordered, (SELECT stop FROM last_day)) - since AS days
  FROM member m LEFT JOIN shop_sessions s ON s.user_id = m.user_id LEFT JOIN shop_orders o ON o.session_id = s.session_id
  GROUP BY m.user_id, m.variant, since
), steps AS (
  SELECT w.variant, w.days AS day, count(*) AS ordered,
         (SELECT count(*) FROM watched r WHERE r.variant = w.variant AND r.days >= w.days) AS at_risk
  FROM watched w WHERE w.ordered IS NOT NULL
  GROUP BY w.variant, w.days
), rates AS (
  SELECT e.days, count(*) FILTER (w.days = e.days AND w.ordered IS NOT NULL) AS d, count(*) AS n,
         count(*) FILTER (w.days = e.days AND w.ordered IS NOT NULL AND w.variant = 'treatment') AS d1, count(*) FILTER (w.variant = 'treatment') AS n1
  FROM (SELECT DISTINCT days FROM watched WHERE ordered IS NOT NULL) e JOIN watched w ON w.days >= e.days
  GROUP BY e.days
), test AS (
  SELECT sum(d1 - d * n1 / n) / nullif(sqrt(sum(CASE WHEN n > 1 THEN d * n1 / n * (n - n1) / n * (n - d) / (n - 1) ELSE 0 END)), 0) AS z FROM rates
)
SELECT variant, day::INT AS day, at_risk, ordered, product(1 - ordered / at_risk) OVER (PARTITION BY variant ORDER BY day) AS waiting_share,
       CASE WHEN z IS NULL THEN NULL WHEN abs(z) > 37 THEN 0.0 WHEN abs(z) < 7.07106781186547 THEN 2 * exp(-abs(z) * abs(z) / 2) * ((((((0.0352624965998911 * abs(z) + 0.700383064443688) * abs(z) + 6.37396220353165) * abs(z) + 33.912866078383) * abs(z) + 112.079291497871) * abs(z) + 221.213596169931) * abs(z) + 220.206867912376) / (((((((0.0883883476483184 * abs(z) + 1.75566716318264) * abs(z) + 16.064177579207) * abs(z) + 86.7807322029461) * abs(z) + 296.564248779674) * abs(z) + 637.333633378831) * abs(z) + 793.826512519948) * abs(z) + 440.413735824752) ELSE 2 * exp(-abs(z) * abs(z) / 2) / (abs(z) + 1 / (abs(z) + 2 / (abs(z) + 3 / (abs(z) + 4 / (abs(z) + 0.65))))) / 2.506628274631 END AS p_value
FROM steps, test
