-- Session length in minutes.
SELECT session_id, session_start, date_diff('microsecond', session_start, session_end)::DOUBLE / 60000000.0 AS duration_minutes
FROM (SELECT DISTINCT * FROM shop_sessions)
