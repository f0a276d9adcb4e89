-- The three-stage funnel per session traffic source.
SELECT s.traffic_source,
       count(DISTINCT CASE WHEN e.event_type = 'view_product' THEN e.session_id END)::BIGINT AS views,
       count(DISTINCT CASE WHEN e.event_type = 'add_to_cart' THEN e.session_id END)::BIGINT AS adds,
       count(DISTINCT CASE WHEN e.event_type = 'purchase' THEN e.session_id END)::BIGINT AS purchases
FROM shop_events e JOIN shop_sessions s ON e.session_id = s.session_id
GROUP BY s.traffic_source
