-- Revenue per user since the start, less what the revenue before it explains, compared between the arms.
WITH member AS (
  SELECT user_id, any_value(variant) AS variant, min(assignment_date) AS since
  FROM experiment_assignments
  WHERE experiment_name = 'ffl_checkout_banner' AND variant IN ('control', 'treatment')
  GROUP BY user_id HAVING count(DISTINCT variant) = 1 AND min(assignment_date) IS NOT NULL
), paid AS (
  SELECT DISTINCT o.order_id, s.user_id, o.order_timestamp::DATE AS day, o.revenue::DOUBLE AS revenue
  FROM shop_orders o JOIN shop_sessions s USING (session_id)
), spent AS (
  SELECT m.user_id, m.variant,
         coalesce(sum(revenue) FILTER (day < since), 0) AS x, coalesce(sum(revenue) FILTER (day >= since), 0) AS y
  FROM member m LEFT JOIN paid p USING (user_id)
  GROUP BY ALL
), slope AS (
  SELECT coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta, avg(x) AS middle FROM spent
), freed AS (
  SELECT variant, theta, y - theta * (x - middle) AS a FROM spent, slope
), arms AS (
  SELECT (SELECT theta FROM slope) AS theta,
         count(*) FILTER (variant = 'control') AS nc, count(*) FILTER (variant = 'treatment') AS nt,
         avg(a) FILTER (variant = 'control') AS mc, avg(a) FILTER (variant = 'treatment') AS mt,
         sqrt(var_samp(a) FILTER (variant = 'control') / nc + var_samp(a) FILTER (variant = 'treatment') / nt) AS se
  FROM freed
), tested AS (
  SELECT *, CASE WHEN z IS NULL THEN NULL WHEN abs(z) > 37 THEN 0.0 WHEN abs(z) < 7.07106781186547 THEN 2 * exp(-abs(z) * abs(z) / 2) * ((((((0.0352624965998911 * abs(z) + 0.700383064443688) * abs(z) + 6.37396220353165) * abs(z) + 33.912866078383) * abs(z) + 112.079291497871) * abs(z) + 221.213596169931) * abs(z) + 220.206867912376) / (((((((0.0883883476483184 * abs(z) + 1.75566716318264) * abs(z) + 16.064177579207) * abs(z) + 86.7807322029461) * abs(z) + 296.564248779674) * abs(z) + 637.333633378831) * abs(z) + 793.826512519948) * abs(z) + 440.413735824752) ELSE 2 * exp(-abs(z) * abs(z) / 2) / (abs(z) + 1 / (abs(z) + 2 / (abs(z) + 3 / (abs(z) + 4 / (abs(z) + 0.65))))) / 2.506628274631 END AS p_value
  FROM (SELECT *, (mt - mc) / nullif(se, 0) AS z FROM arms)
)
SELECT nc AS control_users, nt AS treatment_users, theta, mc AS control_mean, mt AS treatment_mean, mt - mc AS difference,
       se AS standard_error, p_value, coalesce(p_value < 0.05, false) AS significant
FROM tested
