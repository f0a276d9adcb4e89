-- Mean revenue per session by arm with Welch's test.
WITH labelled AS (
  SELECT DISTINCT a.variant, s.session_id
  FROM shop_sessions s JOIN experiment_assignments a ON s.user_id = a.user_id
  WHERE a.experiment_name = 'ffl_checkout_banner' AND a.variant IN ('control', 'treatment')
), revenue AS (
  SELECT session_id, sum(revenue)::DOUBLE AS r FROM (SELECT DISTINCT * FROM shop_orders) WHERE session_id IS NOT NULL GROUP BY session_id
), per_session AS (
  SELECT l.variant, l.session_id, coalesce(r.r, 0.0) AS value FROM labelled l LEFT JOIN revenue r ON r.session_id = l.session_id
), s AS (
  SELECT count(*) FILTER (WHERE variant = 'control') AS nc, avg(value) FILTER (WHERE variant = 'control') AS mc,
         var_samp(value) FILTER (WHERE variant = 'control') AS vc,
         count(*) FILTER (WHERE variant = 'treatment') AS nt, avg(value) FILTER (WHERE variant = 'treatment') AS mt,
         var_samp(value) FILTER (WHERE variant = 'treatment') AS vt
  FROM per_session
), zs AS (
  SELECT *, CASE WHEN sqrt(vt / NULLIF(nt, 0) + vc / NULLIF(nc, 0)) > 0
                 THEN (mt - mc) / sqrt(vt / NULLIF(nt, 0) + vc / NULLIF(nc, 0)) END AS z
  FROM s
), ps AS (
  SELECT *, CASE WHEN z IS NULL THEN NULL WHEN abs(z) > 37 THEN 0.0 WHEN abs(z) < 7.07106781186547 THEN 2 * exp(-abs(z) * abs(z) / 2) * ((((((0.0352624965998911 * abs(z) + 0.700383064443688) * abs(z) + 6.37396220353165) * abs(z) + 33.912866078383) * abs(z) + 112.079291497871) * abs(z) + 221.213596169931) * abs(z) + 220.206867912376) / (((((((0.0883883476483184 * abs(z) + 1.75566716318264) * abs(z) + 16.064177579207) * abs(z) + 86.7807322029461) * abs(z) + 296.564248779674) * abs(z) + 637.333633378831) * abs(z) + 793.826512519948) * abs(z) + 440.413735824752) ELSE 2 * exp(-abs(z) * abs(z) / 2) / (abs(z) + 1 / (abs(z) + 2 / (abs(z) + 3 / (abs(z) + 4 / (abs(z) + 0.65))))) / 2.506628274631 END AS p_value FROM zs
)
SELECT nc::BIGINT AS control_sessions, mc AS control_mean, nt::BIGINT AS treatment_sessions, mt AS treatment_mean,
       (mt - mc) / NULLIF(mc, 0) AS lift, z, p_value, coalesce(p_value < 0.05, false) AS significant
FROM ps
