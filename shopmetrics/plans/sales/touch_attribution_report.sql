with touches as (
    select o.order_id, o.revenue, s.traffic_source,
           row_number() over (partition by o.order_id order by s.session_start, s.session_id) as nth,
           count(*) over (partition by o.order_id) as total
    from (select distinct order_id, user_id, order_timestamp, revenue from shop_orders where revenue is not null) o
    join (select distinct session_id, user_id, session_start, traffic_source from shop_sessions) s
      on s.user_id = o.user_id and s.session_start <= o.order_timestamp
)
select traffic_source,
       count(distinct order_id) as orders,
       coalesce(sum(revenue) filter (nth = 1), 0) as first_touch_revenue,
       coalesce(sum(revenue) filter (nth = total), 0) as last_touch_revenue,
       sum(revenue::double / total) as linear_revenue
from touches
group by traffic_source
