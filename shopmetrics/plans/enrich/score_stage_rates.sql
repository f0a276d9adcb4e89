-- Expected stage rates per session and product.
WITH t AS (
  SELECT DISTINCT session_id, user_id, product_id FROM shop_events
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
), s AS (
  SELECT t.*, p.product_type,
         coalesce(t.user_id IN (SELECT user_id FROM shop_users WHERE state IN ('CA', 'WA', 'NY')), false) AS restricted
  FROM t LEFT JOIN shop_products p ON p.product_id = t.product_id
)
SELECT *,
       CASE product_type WHEN 'handgun' THEN 0.70 WHEN 'rifle' THEN 0.65 WHEN 'ammo' THEN 0.80 ELSE 0.85 END::DOUBLE AS view_prob,
       (CASE product_type WHEN 'handgun' THEN 0.35 WHEN 'rifle' THEN 0.30 WHEN 'ammo' THEN 0.50 ELSE 0.55 END::DOUBLE
         * CASE WHEN restricted THEN 0.85 ELSE 1.0 END) AS add_prob,
       CASE WHEN product_type IN ('handgun', 'rifle') THEN 0.85 END::DOUBLE AS ffl_prob,
       (CASE product_type WHEN 'handgun' THEN 0.25 WHEN 'rifle' THEN 0.22 WHEN 'ammo' THEN 0.45 ELSE 0.50 END::DOUBLE
         * CASE WHEN restricted THEN 0.70 ELSE 1.0 END) AS purchase_prob
FROM s
