-- Silver after one cleaning run: existing rows plus newly accepted pending rows.
SELECT * FROM silver_events
UNION ALL
SELECT id, user_id, event_name, advertiser, campaign, gender, income, page_url,
       region || ' - ' || country AS location,
       (SELECT max(ingestion_time) FROM bronze_events) AS cleaning_time, false AS processed
FROM bronze_events
WHERE processed = false
  AND NOT (coalesce(gender = 'unknown', false) OR coalesce(region = 'undefined', false)
           OR coalesce(income = 'unknown', false))
  AND id NOT IN (SELECT id FROM silver_events UNION ALL SELECT id FROM silver_rejects)
