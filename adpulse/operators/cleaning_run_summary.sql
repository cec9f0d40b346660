-- Accepted and rejected rows and id range of every past cleaning run.
WITH r AS (
    SELECT cleaning_time, id, 1 AS acc FROM silver_events
    UNION ALL SELECT cleaning_time, id, 0 FROM silver_rejects)
SELECT cleaning_time, CAST(sum(acc) AS BIGINT) AS accepted, CAST(sum(1 - acc) AS BIGINT) AS rejected,
       min(id) AS min_id, max(id) AS max_id,
       sum(1 - acc)::DOUBLE / count(*) AS reject_share
FROM r GROUP BY cleaning_time
