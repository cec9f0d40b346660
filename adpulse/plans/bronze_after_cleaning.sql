-- Bronze after one cleaning run: pending rows read processed = true.
SELECT id, user_id, event_name, advertiser, campaign, gender, income, page_url, region, country,
       ingestion_time, CASE WHEN processed = false THEN true ELSE processed END AS processed
FROM bronze_events
