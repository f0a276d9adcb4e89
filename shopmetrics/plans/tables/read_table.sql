-- The sessions table exactly as stored.
SELECT session_id, user_id, session_start, session_end, traffic_source, device_type FROM shop_sessions
