WITH one_user AS (
    SELECT user_id,
           CASE WHEN count(DISTINCT acquisition_channel) = 1 THEN min(acquisition_channel) END AS acquisition_channel,
           CASE WHEN count(DISTINCT state) = 1 THEN min(state) END AS state
    FROM shop_users
    GROUP BY user_id
), visits AS (
    SELECT DISTINCT s.session_id, s.user_id, CAST(date_trunc('month', s.session_start) AS DATE) AS month,
           u.acquisition_channel, u.state, s.device_type
    FROM shop_sessions s LEFT JOIN one_user u USING (user_id)
), sales AS (
    SELECT session_id, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
    FROM (SELECT DISTINCT order_id, session_id, revenue FROM shop_orders)
    GROUP BY session_id
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END,
                 CASE WHEN grouping(state) = 0 THEN 'state' END,
                 CASE WHEN grouping(device_type) = 0 THEN 'device_type' END) AS split_by,
       month, acquisition_channel, state, device_type,
       count(*) AS sessions, count(DISTINCT user_id) AS visitors, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       sum(revenue) AS revenue, coalesce(sum(orders), 0) / count(*) AS conversion_rate
FROM visits LEFT JOIN sales USING (session_id)
GROUP BY CUBE (month, acquisition_channel, state, device_type)
