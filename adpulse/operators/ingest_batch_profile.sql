-- Size, id range and advertiser spread of every ingest batch.
SELECT ingestion_time, count(*) AS rows, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT advertiser) AS advertisers,
       count(*) FILTER (WHERE user_id IS NULL) AS unparsed_user,
       count(*) FILTER (WHERE processed = false) AS pending
FROM bronze_events
GROUP BY ingestion_time
