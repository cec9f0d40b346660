-- Rows repeating an earlier row's whole payload, NULL equal to NULL.
WITH r AS (
    SELECT id, ingestion_time,
           row_number() OVER w AS copy_number,
           first_value(id) OVER w AS first_id,
           first_value(ingestion_time) OVER w AS first_time
    FROM bronze_events
    WINDOW w AS (PARTITION BY user_id, event_name, advertiser, campaign, gender, income,
                              page_url, region, country ORDER BY id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, first_id, CAST(copy_number AS INTEGER) AS copy_number,
       (epoch_us(ingestion_time) - epoch_us(first_time)) / 1e6 AS delay_seconds
FROM r WHERE copy_number >= 2
