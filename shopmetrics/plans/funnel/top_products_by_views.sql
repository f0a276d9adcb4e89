-- The ten products viewed in the most distinct sessions.
WITH viewed AS (
  SELECT product_id, count(DISTINCT session_id) AS viewing_sessions
  FROM shop_events
  WHERE event_type = 'view_product' AND product_id IS NOT NULL AND session_id IS NOT NULL
  GROUP BY product_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY viewing_sessions DESC, product_id) AS view_rank FROM viewed
)
SELECT r.view_rank::INTEGER AS view_rank, r.product_id, p.product_type, r.viewing_sessions::BIGINT AS viewing_sessions
FROM ranked r LEFT JOIN shop_products p ON p.product_id = r.product_id
WHERE r.view_rank <= 10
