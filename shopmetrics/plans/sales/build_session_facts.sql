select distinct s.session_id, s.user_id, s.session_start, s.traffic_source, s.device_type,
       (select case when count(distinct u.acquisition_channel) = 1 then max(u.acquisition_channel) end
        from shop_users u where u.user_id = s.user_id) as acquisition_channel,
       s.session_id in (select session_id from shop_events where event_type = 'view_product' and session_id is not null) as viewed,
       s.session_id in (select session_id from shop_events where event_type = 'add_to_cart' and session_id is not null) as added,
       s.session_id in (select session_id from shop_events where event_type = 'ffl_submitted' and session_id is not null) as ffl_submitted,
       s.session_id in (select session_id from shop_events where event_type = 'purchase' and session_id is not null) as purchased,
       (select count(distinct o.order_id) from shop_orders o where o.session_id = s.session_id) as orders,
       (select sum(o.revenue) from (select distinct * from shop_orders) o where o.session_id = s.session_id) as revenue
from shop_sessions s
