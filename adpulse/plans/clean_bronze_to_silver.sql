-- One cleaning run over the seeded tables, as of the newest landing time.
SELECT id,
       CASE WHEN coalesce(gender = 'unknown', false) OR coalesce(region = 'undefined', false)
                 OR coalesce(income = 'unknown', false) THEN 'silver_rejects' ELSE 'silver_events' END AS route,
       user_id, event_name, advertiser, campaign, gender, income, page_url,
       CASE WHEN coalesce(gender = 'unknown', false) OR coalesce(region = 'undefined', false)
                 OR coalesce(income = 'unknown', false)
            THEN region || '-' || country ELSE region || ' - ' || country END AS location,
       (SELECT max(ingestion_time) FROM bronze_events) AS cleaning_time,
       false AS processed
FROM bronze_events
WHERE processed = false
  AND id NOT IN (SELECT id FROM silver_events UNION ALL SELECT id FROM silver_rejects)
