-- Users holding more than one distinct variant of the same experiment.
SELECT experiment_name, user_id,
       list_sort(array_agg(DISTINCT variant) FILTER (WHERE variant IS NOT NULL)) AS variants,
       count(*)::BIGINT AS rows
FROM experiment_assignments
WHERE experiment_name IS NOT NULL
GROUP BY experiment_name, user_id
HAVING count(DISTINCT variant) > 1
