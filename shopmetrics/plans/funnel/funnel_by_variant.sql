-- Four stage counts per variant of one experiment.
SELECT a.variant,
       count(DISTINCT CASE WHEN e.event_type = 'view_product' THEN e.session_id END)::BIGINT AS views,
       count(DISTINCT CASE WHEN e.event_type = 'add_to_cart' THEN e.session_id END)::BIGINT AS adds,
       count(DISTINCT CASE WHEN e.event_type = 'ffl_submitted' THEN e.session_id END)::BIGINT AS ffl,
       count(DISTINCT CASE WHEN e.event_type = 'purchase' THEN e.session_id END)::BIGINT AS purchases
FROM shop_events e
JOIN experiment_assignments a ON e.user_id = a.user_id AND a.experiment_name = 'ffl_checkout_banner'
GROUP BY a.variant
