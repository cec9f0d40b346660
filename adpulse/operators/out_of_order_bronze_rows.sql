-- Rows landed earlier than some row with a smaller id.
SELECT id, ingestion_time, prior_max,
       (epoch_us(prior_max) - epoch_us(ingestion_time)) / 1e6 AS lag_seconds
FROM (SELECT id, ingestion_time,
             max(ingestion_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM bronze_events)
WHERE ingestion_time < prior_max
