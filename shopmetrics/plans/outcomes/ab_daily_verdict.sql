-- Evidence after each day that first orders don't fall evenly into two evenly split arms.
WITH member AS (
  SELECT user_id, any_value(variant) AS variant, min(assignment_date) AS since
  FROM experiment_assignments
  WHERE experiment_name = 'ffl_checkout_banner' AND variant IN ('control', 'treatment')
  GROUP BY user_id HAVING count(DISTINCT variant) = 1
), convert AS (
  SELECT m.user_id, m.variant, min(o.order_timestamp::DATE) AS day
  FROM shop_orders o JOIN shop_sessions s USING (session_id) JOIN member m ON m.user_id = s.user_id
  WHERE o.order_timestamp::DATE >= m.since
  GROUP BY ALL
), total AS (
  SELECT d.day::DATE AS day,
         (SELECT count(*) FROM convert c WHERE c.day <= d.day AND variant = 'control') AS c,
         (SELECT count(*) FROM convert c WHERE c.day <= d.day AND variant = 'treatment') AS t
  FROM (SELECT unnest(generate_series((SELECT min(day) FROM convert), (SELECT max(day) FROM convert), INTERVAL 1 DAY)) AS day) d
), weighed AS (
  SELECT *, exp((c + t) * ln(2) + lgamma(c + 1) + lgamma(t + 1) - lgamma(c + t + 2)) AS evidence FROM total
), tested AS (
  SELECT *, least(1, 1 / max(evidence) OVER (ORDER BY day)) AS p FROM weighed
)
SELECT day, c AS control_converted, t AS treatment_converted, evidence, p AS p_value, p < 0.05 AS significant FROM tested
