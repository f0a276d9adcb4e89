-- Assigned users per experiment and variant and their share of the experiment.
WITH pairs AS (
  SELECT DISTINCT experiment_name, variant, user_id FROM experiment_assignments WHERE experiment_name IS NOT NULL
), per_experiment AS (
  SELECT experiment_name, count(DISTINCT user_id) AS n FROM pairs GROUP BY experiment_name
)
SELECT p.experiment_name, p.variant, count(*)::BIGINT AS users, count(*)::DOUBLE / NULLIF(max(e.n), 0) AS share
FROM pairs p JOIN per_experiment e ON e.experiment_name = p.experiment_name
GROUP BY p.experiment_name, p.variant
