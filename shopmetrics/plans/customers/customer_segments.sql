WITH buyers AS (
    SELECT user_id, max(order_timestamp) AS last_order_at, count(DISTINCT order_id) AS orders,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(20, 2)) AS revenue
    FROM (SELECT DISTINCT * FROM shop_orders)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM buyers
