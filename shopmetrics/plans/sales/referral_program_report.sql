with referred as (
    select distinct user_id, date_trunc('month', signup_date)::date as signup_month
    from shop_users where acquisition_channel = 'referral' and signup_date is not null
),
money as (
    select r.signup_month,
           (select sum(amount) from (select distinct * from referral_rewards) w where w.referred_user_id = r.user_id) as reward,
           (select sum(revenue) from (select distinct * from shop_orders) o where o.user_id = r.user_id) as revenue,
           r.user_id in (select referred_user_id from referral_rewards) as rewarded
    from referred r
)
select signup_month, count(*) as users, count(*) filter (rewarded) as rewarded_users,
       coalesce(sum(reward), 0) as reward_cost, coalesce(sum(reward), 0)::double / count(*) as cac,
       sum(revenue) as total_revenue, sum(revenue) - coalesce(sum(reward), 0) as profit
from money group by signup_month
