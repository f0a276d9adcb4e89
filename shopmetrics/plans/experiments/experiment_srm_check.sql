-- Sample-ratio mismatch of the control/treatment split per experiment.
WITH pairs AS (
  SELECT DISTINCT experiment_name, variant, user_id FROM experiment_assignments
  WHERE experiment_name IS NOT NULL AND variant IN ('control', 'treatment')
), counts AS (
  SELECT experiment_name, count(*) FILTER (WHERE variant = 'control') AS c, count(*) FILTER (WHERE variant = 'treatment') AS t
  FROM pairs GROUP BY experiment_name
), chi AS (
  SELECT *, (t - (c + t) * 0.5) ^ 2 / NULLIF((c + t) * 0.5, 0) + (c - (c + t) * 0.5) ^ 2 / NULLIF((c + t) * 0.5, 0) AS chi_square
  FROM counts
), zs AS (
  SELECT *, sqrt(chi_square) AS z FROM chi
), ps AS (
  SELECT *, CASE WHEN z IS NULL THEN NULL WHEN abs(z) > 37 THEN 0.0 WHEN abs(z) < 7.07106781186547 THEN 2 * exp(-abs(z) * abs(z) / 2) * ((((((0.0352624965998911 * abs(z) + 0.700383064443688) * abs(z) + 6.37396220353165) * abs(z) + 33.912866078383) * abs(z) + 112.079291497871) * abs(z) + 221.213596169931) * abs(z) + 220.206867912376) / (((((((0.0883883476483184 * abs(z) + 1.75566716318264) * abs(z) + 16.064177579207) * abs(z) + 86.7807322029461) * abs(z) + 296.564248779674) * abs(z) + 637.333633378831) * abs(z) + 793.826512519948) * abs(z) + 440.413735824752) ELSE 2 * exp(-abs(z) * abs(z) / 2) / (abs(z) + 1 / (abs(z) + 2 / (abs(z) + 3 / (abs(z) + 4 / (abs(z) + 0.65))))) / 2.506628274631 END AS p_value FROM zs
)
SELECT experiment_name, c::BIGINT AS control_users, t::BIGINT AS treatment_users,
       t::DOUBLE / NULLIF(c + t, 0) AS treatment_share, chi_square, p_value, coalesce(p_value < 0.001, false) AS mismatch
FROM ps
