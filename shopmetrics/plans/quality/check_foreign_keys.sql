-- Orphaned references for each of the seven store foreign keys.
WITH refs AS (
  SELECT 'shop_sessions' AS child_table, 'user_id' AS child_column, 'shop_users' AS parent_table, user_id AS v,
         user_id IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) AS found FROM shop_sessions WHERE user_id IS NOT NULL
  UNION ALL SELECT 'shop_events', 'session_id', 'shop_sessions', session_id,
         session_id IN (SELECT session_id FROM shop_sessions WHERE session_id IS NOT NULL) FROM shop_events WHERE session_id IS NOT NULL
  UNION ALL SELECT 'shop_events', 'user_id', 'shop_users', user_id,
         user_id IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) FROM shop_events WHERE user_id IS NOT NULL
  UNION ALL SELECT 'shop_events', 'product_id', 'shop_products', product_id,
         product_id IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) FROM shop_events WHERE product_id IS NOT NULL
  UNION ALL SELECT 'shop_orders', 'user_id', 'shop_users', user_id,
         user_id IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) FROM shop_orders WHERE user_id IS NOT NULL
  UNION ALL SELECT 'shop_orders', 'session_id', 'shop_sessions', session_id,
         session_id IN (SELECT session_id FROM shop_sessions WHERE session_id IS NOT NULL) FROM shop_orders WHERE session_id IS NOT NULL
  UNION ALL SELECT 'experiment_assignments', 'user_id', 'shop_users', user_id,
         user_id IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) FROM experiment_assignments WHERE user_id IS NOT NULL
), keys AS (
  SELECT * FROM (VALUES ('shop_sessions', 'user_id', 'shop_users'), ('shop_events', 'session_id', 'shop_sessions'),
    ('shop_events', 'user_id', 'shop_users'), ('shop_events', 'product_id', 'shop_products'), ('shop_orders', 'user_id', 'shop_users'),
    ('shop_orders', 'session_id', 'shop_sessions'), ('experiment_assignments', 'user_id', 'shop_users')) t(child_table, child_column, parent_table)
)
SELECT k.child_table, k.child_column, k.parent_table,
       count(r.v) FILTER (WHERE NOT r.found)::BIGINT AS orphan_rows,
       count(DISTINCT r.v) FILTER (WHERE NOT r.found)::BIGINT AS orphan_values
FROM keys k LEFT JOIN refs r ON r.child_table = k.child_table AND r.child_column = k.child_column
GROUP BY 1, 2, 3
