with seen as (
    select product_id, list(distinct session_id) as visits
    from shop_events
    where event_type = 'view_product' and session_id is not null and product_id is not null
    group by product_id
),
overlap as (
    select p.product_id, q.product_id as related_product_id,
           len(list_intersect(p.visits, q.visits)) as shared_sessions,
           len(p.visits) as sessions
    from seen p join seen q on p.product_id <> q.product_id
)
select product_id,
       row_number() over (partition by product_id order by shared_sessions desc, related_product_id) as related_rank,
       related_product_id, shared_sessions, shared_sessions / sessions as share
from overlap
where shared_sessions > 0
qualify related_rank <= 10
