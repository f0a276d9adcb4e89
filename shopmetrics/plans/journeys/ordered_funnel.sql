-- Sessions with a chain of events through the steps for one product, half an hour long at most.
WITH seen AS (
  SELECT DISTINCT session_id, product_id, event_type, event_timestamp AS at
  FROM shop_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL
), viewed AS (
  SELECT s.*, p.requires_ffl FROM seen s LEFT JOIN shop_products p USING (product_id) WHERE event_type = 'view_product'
), added AS (
  SELECT v.session_id, v.product_id, v.requires_ffl, v.at AS began, a.at
  FROM viewed v JOIN seen a USING (session_id, product_id)
  WHERE a.event_type = 'add_to_cart' AND a.at BETWEEN v.at AND v.at + INTERVAL 30 MINUTE
), licensed AS (
  SELECT a.session_id, a.product_id, a.requires_ffl, a.began, l.at
  FROM added a JOIN seen l USING (session_id, product_id)
  WHERE a.requires_ffl AND l.event_type = 'ffl_submitted' AND l.at BETWEEN a.at AND a.began + INTERVAL 30 MINUTE
), ready AS (
  SELECT * FROM licensed UNION ALL SELECT * FROM added WHERE requires_ffl IS NOT TRUE
), bought AS (
  SELECT r.session_id, r.requires_ffl
  FROM ready r JOIN seen b USING (session_id, product_id)
  WHERE b.event_type = 'purchase' AND b.at BETWEEN r.at AND r.began + INTERVAL 30 MINUTE
), reached AS (
  SELECT requires_ffl, session_id, 1 AS step FROM viewed
  UNION SELECT requires_ffl, session_id, 2 FROM added
  UNION SELECT requires_ffl, session_id, 3 FROM licensed
  UNION SELECT requires_ffl, session_id, 4 FROM bought
)
SELECT requires_ffl, count(*) FILTER (step = 1) AS views, count(*) FILTER (step = 2) AS adds,
       CASE WHEN requires_ffl THEN count(*) FILTER (step = 3) END AS ffl,
       count(*) FILTER (step = 4) AS purchases, purchases / views AS completion_rate
FROM reached
GROUP BY requires_ffl
