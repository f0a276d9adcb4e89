-- Spend rows with NaN cost as NULL.
SELECT spend_date, channel, CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost FROM channel_spend
