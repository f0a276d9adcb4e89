-- The event log with its event date.
SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM shop_events
