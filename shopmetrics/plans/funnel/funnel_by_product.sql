-- Viewing, adding and purchasing sessions per product seen in the log.
SELECT product_id,
       count(DISTINCT CASE WHEN event_type = 'view_product' THEN session_id END)::BIGINT AS views,
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN session_id END)::BIGINT AS adds,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END)::BIGINT AS purchases,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END)::DOUBLE
         / NULLIF(count(DISTINCT CASE WHEN event_type = 'view_product' THEN session_id END), 0) AS purchase_rate
FROM shop_events
WHERE product_id IS NOT NULL
GROUP BY product_id
