-- One order per distinct purchase event of a known product.
SELECT e.event_id AS order_id, e.user_id, e.session_id, e.event_timestamp AS order_timestamp,
       CASE WHEN p.product_type IN ('handgun', 'rifle') THEN 'pending_ffl' ELSE 'completed' END AS order_status,
       coalesce(p.product_type IN ('handgun', 'rifle'), false) AS shipped_to_ffl,
       p.price AS revenue
FROM (SELECT DISTINCT event_id, user_id, session_id, event_timestamp, product_id FROM shop_events WHERE event_type = 'purchase') e
JOIN shop_products p ON p.product_id = e.product_id
