-- Pending and unflagged bronze rows per landing hour.
SELECT date_trunc('hour', ingestion_time) AS hour,
       count(*) FILTER (WHERE processed = false) AS pending,
       count(*) FILTER (WHERE processed IS NULL) AS unknown_flag,
       count(*) FILTER (WHERE processed = true) AS processed_rows,
       min(ingestion_time) FILTER (WHERE processed = false) AS oldest_pending
FROM bronze_events
GROUP BY 1
HAVING count(*) FILTER (WHERE processed = false OR processed IS NULL) > 0
