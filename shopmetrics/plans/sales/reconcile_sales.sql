with bill as (
    select order_id, sum(coalesce(line_amount, 0)) as total
    from (select distinct * from order_lines) group by order_id
)
select distinct 'purchase_without_order' as issue, session_id as id, null::decimal(20,2) as difference
from shop_events
where event_type = 'purchase' and session_id is not null
  and session_id not in (select session_id from shop_orders where session_id is not null)
union all
select distinct 'order_without_purchase', order_id, null
from shop_orders o
where not exists (select 1 from shop_events e where e.event_type = 'purchase' and e.session_id = o.session_id)
union all
select distinct 'order_without_lines', order_id, null
from shop_orders where order_id not in (select order_id from bill)
union all
select 'lines_without_order', order_id, null
from bill where order_id not in (select order_id from shop_orders)
union all
select distinct 'total_differs', order_id, revenue - total
from shop_orders join bill using (order_id) where revenue <> total
