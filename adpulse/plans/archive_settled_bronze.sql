-- Bronze rows moved to the archive and kept, per landing day.
WITH placed AS (
    SELECT id FROM (SELECT id FROM silver_events UNION ALL SELECT id FROM silver_rejects)
    GROUP BY id HAVING count(*) = 1),
marked AS (
    SELECT CAST(ingestion_time AS DATE) AS day,
           coalesce(processed, false) AND id IN (SELECT id FROM placed)
           AND ingestion_time < (SELECT date_trunc('day', max(ingestion_time)) - INTERVAL 3 DAY
                                 FROM bronze_events) AS settled
    FROM bronze_events)
SELECT day, count(*) AS rows_before, count(*) FILTER (WHERE settled) AS rows_archived,
       count(*) FILTER (WHERE NOT settled) AS rows_kept
FROM marked GROUP BY day
