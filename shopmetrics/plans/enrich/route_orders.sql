-- Routing of each distinct purchase event.
SELECT e.event_id, e.product_id, p.product_type,
       CASE WHEN p.product_type IN ('handgun', 'rifle') THEN 'pending_ffl' ELSE 'completed' END AS order_status,
       coalesce(p.product_type IN ('handgun', 'rifle'), false) AS shipped_to_ffl
FROM (SELECT DISTINCT event_id, product_id FROM shop_events WHERE event_type = 'purchase') e
LEFT JOIN shop_products p ON p.product_id = e.product_id
