-- One row per distinct event, as first delivered.
SELECT DISTINCT event_id, session_id, user_id, event_type, product_id, event_timestamp, ingested_at FROM shop_events
