-- Over-long string values per declared column of the store tables.
SELECT 'shop_users' AS table_name, 'state' AS column_name, 10::INTEGER AS max_length, count(*) FILTER (WHERE length(state) > 10)::BIGINT AS rows_too_long, max(length(state))::INTEGER AS longest FROM shop_users
UNION ALL SELECT 'shop_users' AS table_name, 'device_type' AS column_name, 20::INTEGER AS max_length, count(*) FILTER (WHERE length(device_type) > 20)::BIGINT AS rows_too_long, max(length(device_type))::INTEGER AS longest FROM shop_users
UNION ALL SELECT 'shop_users' AS table_name, 'acquisition_channel' AS column_name, 50::INTEGER AS max_length, count(*) FILTER (WHERE length(acquisition_channel) > 50)::BIGINT AS rows_too_long, max(length(acquisition_channel))::INTEGER AS longest FROM shop_users
UNION ALL SELECT 'shop_sessions' AS table_name, 'traffic_source' AS column_name, 50::INTEGER AS max_length, count(*) FILTER (WHERE length(traffic_source) > 50)::BIGINT AS rows_too_long, max(length(traffic_source))::INTEGER AS longest FROM shop_sessions
UNION ALL SELECT 'shop_sessions' AS table_name, 'device_type' AS column_name, 20::INTEGER AS max_length, count(*) FILTER (WHERE length(device_type) > 20)::BIGINT AS rows_too_long, max(length(device_type))::INTEGER AS longest FROM shop_sessions
UNION ALL SELECT 'shop_products' AS table_name, 'product_type' AS column_name, 50::INTEGER AS max_length, count(*) FILTER (WHERE length(product_type) > 50)::BIGINT AS rows_too_long, max(length(product_type))::INTEGER AS longest FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'caliber' AS column_name, 20::INTEGER AS max_length, count(*) FILTER (WHERE length(caliber) > 20)::BIGINT AS rows_too_long, max(length(caliber))::INTEGER AS longest FROM shop_products
UNION ALL SELECT 'shop_products' AS table_name, 'manufacturer' AS column_name, 50::INTEGER AS max_length, count(*) FILTER (WHERE length(manufacturer) > 50)::BIGINT AS rows_too_long, max(length(manufacturer))::INTEGER AS longest FROM shop_products
UNION ALL SELECT 'shop_events' AS table_name, 'event_type' AS column_name, 50::INTEGER AS max_length, count(*) FILTER (WHERE length(event_type) > 50)::BIGINT AS rows_too_long, max(length(event_type))::INTEGER AS longest FROM shop_events
UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 50::INTEGER AS max_length, count(*) FILTER (WHERE length(order_status) > 50)::BIGINT AS rows_too_long, max(length(order_status))::INTEGER AS longest FROM shop_orders
UNION ALL SELECT 'experiment_assignments' AS table_name, 'experiment_name' AS column_name, 100::INTEGER AS max_length, count(*) FILTER (WHERE length(experiment_name) > 100)::BIGINT AS rows_too_long, max(length(experiment_name))::INTEGER AS longest FROM experiment_assignments
UNION ALL SELECT 'experiment_assignments' AS table_name, 'variant' AS column_name, 20::INTEGER AS max_length, count(*) FILTER (WHERE length(variant) > 20)::BIGINT AS rows_too_long, max(length(variant))::INTEGER AS longest FROM experiment_assignments
