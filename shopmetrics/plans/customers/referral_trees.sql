WITH RECURSIVE referrals AS (
    SELECT DISTINCT referrer_id, referred_user_id FROM referral_rewards WHERE referrer_id IS NOT NULL
), chains AS (
    SELECT referrer_id, [referrer_id] AS path FROM referrals
    UNION
    SELECT c.referrer_id, list_append(c.path, r.referred_user_id)
    FROM chains c JOIN referrals r ON r.referrer_id = c.path[-1]
    WHERE NOT list_contains(c.path, r.referred_user_id)
), members AS (
    SELECT referrer_id, path[-1] AS user_id, min(len(path)) - 1 AS depth FROM chains WHERE len(path) > 1 GROUP BY ALL
), spent AS (
    SELECT user_id, sum(revenue) AS revenue FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY user_id
), paid AS (
    SELECT referred_user_id AS user_id, sum(amount) AS reward FROM (SELECT DISTINCT * FROM referral_rewards) GROUP BY ALL
)
SELECT r.referrer_id, count(*) FILTER (m.depth = 1) AS direct_users, count(m.user_id) AS tree_users,
       coalesce(max(m.depth), 0) AS depth, sum(s.revenue) AS revenue, coalesce(sum(p.reward), 0) AS reward_cost
FROM (SELECT DISTINCT referrer_id FROM referrals) r
LEFT JOIN members m USING (referrer_id)
LEFT JOIN spent s ON s.user_id = m.user_id
LEFT JOIN paid p ON p.user_id = m.user_id
GROUP BY r.referrer_id
