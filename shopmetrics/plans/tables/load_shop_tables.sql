-- Rows read, loaded and quarantined per store table in a full, parents-first load.
WITH u_rows AS (SELECT user_id, signup_date, state, device_type, acquisition_channel, count(*) AS copies FROM shop_users GROUP BY ALL),
u_keys AS (SELECT user_id, count(*) AS versions FROM u_rows GROUP BY ALL),
u_ok AS (SELECT r.* FROM u_rows r JOIN u_keys k ON r.user_id = k.user_id WHERE r.user_id IS NOT NULL AND k.versions = 1 AND coalesce(length(r.state) <= 10, true) AND coalesce(length(r.device_type) <= 20, true) AND coalesce(length(r.acquisition_channel) <= 50, true)),
p_rows AS (SELECT product_id, product_type, caliber, manufacturer, requires_ffl, price, cost, count(*) AS copies FROM shop_products GROUP BY ALL),
p_keys AS (SELECT product_id, count(*) AS versions FROM p_rows GROUP BY ALL),
p_ok AS (SELECT r.* FROM p_rows r JOIN p_keys k ON r.product_id = k.product_id WHERE r.product_id IS NOT NULL AND k.versions = 1 AND coalesce(length(r.product_type) <= 50, true) AND coalesce(length(r.caliber) <= 20, true) AND coalesce(length(r.manufacturer) <= 50, true)),
s_rows AS (SELECT session_id, user_id, session_start, session_end, traffic_source, device_type, count(*) AS copies FROM shop_sessions GROUP BY ALL),
s_keys AS (SELECT session_id, count(*) AS versions FROM s_rows GROUP BY ALL),
s_ok AS (SELECT r.* FROM s_rows r JOIN s_keys k ON r.session_id = k.session_id WHERE r.session_id IS NOT NULL AND k.versions = 1 AND coalesce(length(r.traffic_source) <= 50, true) AND coalesce(length(r.device_type) <= 20, true) AND (r.user_id IS NULL OR r.user_id IN (SELECT user_id FROM u_ok))),
e_rows AS (SELECT event_id, session_id, user_id, event_type, product_id, event_timestamp, count(*) AS copies FROM shop_events GROUP BY ALL),
e_keys AS (SELECT event_id, count(*) AS versions FROM e_rows GROUP BY ALL),
e_ok AS (SELECT r.* FROM e_rows r JOIN e_keys k ON r.event_id = k.event_id WHERE r.event_id IS NOT NULL AND k.versions = 1 AND coalesce(length(r.event_type) <= 50, true) AND (r.session_id IS NULL OR r.session_id IN (SELECT session_id FROM s_ok)) AND (r.user_id IS NULL OR r.user_id IN (SELECT user_id FROM u_ok)) AND (r.product_id IS NULL OR r.product_id IN (SELECT product_id FROM p_ok))),
o_rows AS (SELECT order_id, user_id, session_id, order_timestamp, order_status, shipped_to_ffl, revenue, count(*) AS copies FROM shop_orders GROUP BY ALL),
o_keys AS (SELECT order_id, count(*) AS versions FROM o_rows GROUP BY ALL),
o_ok AS (SELECT r.* FROM o_rows r JOIN o_keys k ON r.order_id = k.order_id WHERE r.order_id IS NOT NULL AND k.versions = 1 AND coalesce(length(r.order_status) <= 50, true) AND (r.user_id IS NULL OR r.user_id IN (SELECT user_id FROM u_ok)) AND (r.session_id IS NULL OR r.session_id IN (SELECT session_id FROM s_ok))),
a_rows AS (SELECT user_id, experiment_name, variant, assignment_date, count(*) AS copies FROM experiment_assignments GROUP BY ALL),
a_keys AS (SELECT user_id, experiment_name, count(*) AS versions FROM a_rows GROUP BY ALL),
a_ok AS (SELECT r.* FROM a_rows r JOIN a_keys k ON r.user_id = k.user_id AND r.experiment_name = k.experiment_name WHERE r.user_id IS NOT NULL AND r.experiment_name IS NOT NULL AND k.versions = 1 AND coalesce(length(r.experiment_name) <= 100, true) AND coalesce(length(r.variant) <= 20, true) AND (r.user_id IS NULL OR r.user_id IN (SELECT user_id FROM u_ok)))
SELECT 'shop_users' AS table_name, (SELECT coalesce(sum(copies), 0) FROM u_rows)::BIGINT AS rows_read, (SELECT count(*) FROM u_ok)::BIGINT AS rows_loaded, ((SELECT coalesce(sum(copies), 0) FROM u_rows) - (SELECT count(*) FROM u_ok))::BIGINT AS rows_quarantined
UNION ALL SELECT 'shop_products' AS table_name, (SELECT coalesce(sum(copies), 0) FROM p_rows)::BIGINT AS rows_read, (SELECT count(*) FROM p_ok)::BIGINT AS rows_loaded, ((SELECT coalesce(sum(copies), 0) FROM p_rows) - (SELECT count(*) FROM p_ok))::BIGINT AS rows_quarantined
UNION ALL SELECT 'shop_sessions' AS table_name, (SELECT coalesce(sum(copies), 0) FROM s_rows)::BIGINT AS rows_read, (SELECT count(*) FROM s_ok)::BIGINT AS rows_loaded, ((SELECT coalesce(sum(copies), 0) FROM s_rows) - (SELECT count(*) FROM s_ok))::BIGINT AS rows_quarantined
UNION ALL SELECT 'shop_events' AS table_name, (SELECT coalesce(sum(copies), 0) FROM e_rows)::BIGINT AS rows_read, (SELECT count(*) FROM e_ok)::BIGINT AS rows_loaded, ((SELECT coalesce(sum(copies), 0) FROM e_rows) - (SELECT count(*) FROM e_ok))::BIGINT AS rows_quarantined
UNION ALL SELECT 'shop_orders' AS table_name, (SELECT coalesce(sum(copies), 0) FROM o_rows)::BIGINT AS rows_read, (SELECT count(*) FROM o_ok)::BIGINT AS rows_loaded, ((SELECT coalesce(sum(copies), 0) FROM o_rows) - (SELECT count(*) FROM o_ok))::BIGINT AS rows_quarantined
UNION ALL SELECT 'experiment_assignments' AS table_name, (SELECT coalesce(sum(copies), 0) FROM a_rows)::BIGINT AS rows_read, (SELECT count(*) FROM a_ok)::BIGINT AS rows_loaded, ((SELECT coalesce(sum(copies), 0) FROM a_rows) - (SELECT count(*) FROM a_ok))::BIGINT AS rows_quarantined
