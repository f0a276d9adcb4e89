-- Assigned and converted users per variant of one experiment.
WITH assigned AS (
  SELECT DISTINCT variant, user_id FROM experiment_assignments
  WHERE experiment_name = 'ffl_checkout_banner' AND user_id IS NOT NULL
), buyers AS (
  SELECT DISTINCT s.user_id FROM shop_sessions s JOIN shop_orders o ON o.session_id = s.session_id
)
SELECT a.variant, count(*)::BIGINT AS users,
       count(b.user_id)::BIGINT AS converted_users,
       count(b.user_id)::DOUBLE / NULLIF(count(*), 0) AS conversion_rate
FROM assigned a LEFT JOIN buyers b ON a.user_id = b.user_id
GROUP BY a.variant
