-- Distinct events per event hour and event type.
SELECT date_trunc('hour', event_timestamp) AS window_start, event_type, count(DISTINCT event_id)::BIGINT AS events
FROM shop_events GROUP BY 1, 2
