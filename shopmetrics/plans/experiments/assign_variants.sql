-- Stable hash split of every user into control and treatment.
SELECT user_id, 'holiday_bundle_test' AS experiment_name,
       CASE ('0x' || substr(md5('holiday_bundle_test:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 2
            WHEN 0 THEN 'control' ELSE 'treatment' END AS variant,
       DATE '2026-06-01' AS assignment_date
FROM (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL)
