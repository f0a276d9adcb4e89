-- Cumulative sessions and orders per arm up to each day, with lift, z and p.
WITH labelled AS (
  SELECT DISTINCT a.variant, s.session_id, CAST(s.session_start AS DATE) AS start_day
  FROM shop_sessions s JOIN experiment_assignments a ON s.user_id = a.user_id
  WHERE a.experiment_name = 'ffl_checkout_banner' AND a.variant IN ('control', 'treatment')
), bounds AS (
  SELECT min(start_day) AS lo, max(start_day) AS hi FROM labelled
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds WHERE lo IS NOT NULL
), arms AS (
  SELECT d.day,
         count(DISTINCT CASE WHEN l.variant = 'control' THEN l.session_id END) AS nc,
         count(DISTINCT CASE WHEN l.variant = 'control' THEN o.order_id END) AS xc,
         count(DISTINCT CASE WHEN l.variant = 'treatment' THEN l.session_id END) AS nt,
         count(DISTINCT CASE WHEN l.variant = 'treatment' THEN o.order_id END) AS xt
  FROM days d
  LEFT JOIN labelled l ON l.start_day <= d.day
  LEFT JOIN shop_orders o ON o.session_id = l.session_id
  GROUP BY d.day
), rates AS (
  SELECT *, xc::DOUBLE / NULLIF(nc, 0) AS control_rate, xt::DOUBLE / NULLIF(nt, 0) AS treatment_rate,
         (xt + xc)::DOUBLE / NULLIF(nt + nc, 0) AS r
  FROM arms
), zs AS (
  SELECT *, (treatment_rate - control_rate) / NULLIF(control_rate, 0) AS lift,
         CASE WHEN r > 0 AND r < 1
              THEN (treatment_rate - control_rate) / sqrt(r * (1 - r) * (1.0 / NULLIF(nt, 0) + 1.0 / NULLIF(nc, 0)))
         END AS z
  FROM rates
), ps AS (
  SELECT *, CASE WHEN z IS NULL THEN NULL WHEN abs(z) > 37 THEN 0.0 WHEN abs(z) < 7.07106781186547 THEN 2 * exp(-abs(z) * abs(z) / 2) * ((((((0.0352624965998911 * abs(z) + 0.700383064443688) * abs(z) + 6.37396220353165) * abs(z) + 33.912866078383) * abs(z) + 112.079291497871) * abs(z) + 221.213596169931) * abs(z) + 220.206867912376) / (((((((0.0883883476483184 * abs(z) + 1.75566716318264) * abs(z) + 16.064177579207) * abs(z) + 86.7807322029461) * abs(z) + 296.564248779674) * abs(z) + 637.333633378831) * abs(z) + 793.826512519948) * abs(z) + 440.413735824752) ELSE 2 * exp(-abs(z) * abs(z) / 2) / (abs(z) + 1 / (abs(z) + 2 / (abs(z) + 3 / (abs(z) + 4 / (abs(z) + 0.65))))) / 2.506628274631 END AS p_value FROM zs
)
SELECT day, nc::BIGINT AS control_sessions, xc::BIGINT AS control_orders,
       nt::BIGINT AS treatment_sessions, xt::BIGINT AS treatment_orders, lift, z, p_value
FROM ps
