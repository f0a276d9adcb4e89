-- Each distinct event with product type and price, user state and flags.
SELECT e.event_id, e.session_id, e.user_id, e.event_type, e.product_id, e.event_timestamp, e.ingested_at,
       p.product_type, p.price, u.state,
       coalesce(p.product_type IN ('handgun', 'rifle'), false) AS is_regulated,
       coalesce(u.state IN ('CA', 'WA', 'NY'), false) AS is_restricted
FROM (SELECT DISTINCT * FROM shop_events) e
LEFT JOIN shop_products p ON p.product_id = e.product_id
LEFT JOIN (SELECT DISTINCT user_id, state FROM shop_users) u ON u.user_id = e.user_id
