-- NULL and repeated primary keys per store table.
WITH k AS (
  SELECT 'shop_users' AS table_name, user_id::VARCHAR AS k, user_id IS NULL AS nk, md5(CAST(u AS VARCHAR)) AS h FROM shop_users u
  UNION ALL SELECT 'shop_products', product_id::VARCHAR, product_id IS NULL, md5(CAST(p AS VARCHAR)) FROM shop_products p
  UNION ALL SELECT 'shop_sessions', session_id::VARCHAR, session_id IS NULL, md5(CAST(s AS VARCHAR)) FROM shop_sessions s
  UNION ALL SELECT 'shop_events', event_id::VARCHAR, event_id IS NULL, md5(CAST(e AS VARCHAR)) FROM shop_events e
  UNION ALL SELECT 'shop_orders', order_id::VARCHAR, order_id IS NULL, md5(CAST(o AS VARCHAR)) FROM shop_orders o
  UNION ALL SELECT 'experiment_assignments', to_json([user_id::VARCHAR, experiment_name]), user_id IS NULL OR experiment_name IS NULL,
         md5(CAST(a AS VARCHAR)) FROM experiment_assignments a
), per_key AS (
  SELECT table_name, k, nk, count(*) AS n, count(DISTINCT h) AS versions FROM k GROUP BY table_name, k, nk
)
SELECT table_name, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE nk), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE NOT nk AND n > 1)::BIGINT AS duplicated_keys,
       coalesce(sum(n) FILTER (WHERE NOT nk AND n > 1), 0)::BIGINT AS rows_with_duplicated_key,
       count(*) FILTER (WHERE NOT nk AND versions > 1)::BIGINT AS differing_keys
FROM per_key GROUP BY table_name
