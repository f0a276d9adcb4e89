-- Distinct events per arrival-delay bucket.
WITH per_event AS (
  SELECT DISTINCT event_id,
         CASE WHEN date_diff('microsecond', event_timestamp, ingested_at) < 60000000 THEN 'under_1m'
              WHEN date_diff('microsecond', event_timestamp, ingested_at) < 3600000000 THEN '1m_to_1h'
              WHEN date_diff('microsecond', event_timestamp, ingested_at) < 86400000000 THEN '1h_to_1d'
              ELSE 'over_1d' END AS bucket
  FROM shop_events
), buckets AS (
  SELECT * FROM (VALUES ('under_1m'), ('1m_to_1h'), ('1h_to_1d'), ('over_1d')) t(bucket)
)
SELECT b.bucket, count(p.event_id)::BIGINT AS events,
       count(p.event_id)::DOUBLE / NULLIF((SELECT count(*) FROM per_event), 0) AS share
FROM buckets b LEFT JOIN per_event p ON p.bucket = b.bucket
GROUP BY b.bucket
