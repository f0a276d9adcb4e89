-- The purchase-only rate rule per session and product.
WITH t AS (
  SELECT DISTINCT session_id, user_id, product_id FROM shop_events
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
), s AS (
  SELECT t.*, p.product_type,
         coalesce(t.user_id IN (SELECT user_id FROM shop_users WHERE state IN ('CA', 'WA', 'NY')), false) AS restricted
  FROM t LEFT JOIN shop_products p ON p.product_id = t.product_id
)
SELECT *,
       (CASE product_type WHEN 'handgun' THEN 0.30 WHEN 'rifle' THEN 0.30 WHEN 'ammo' THEN 0.50 ELSE 0.65 END::DOUBLE
         * CASE WHEN restricted THEN 0.75 ELSE 1.0 END) AS purchase_prob
FROM s
