-- Headline rates before and after cleaning the backlog.
WITH silver_after AS (
    SELECT * FROM silver_events
    UNION ALL
    SELECT id, user_id, event_name, advertiser, campaign, gender, income, page_url,
           region || ' - ' || country AS location,
           (SELECT max(ingestion_time) FROM bronze_events) AS cleaning_time, false AS processed
    FROM bronze_events
    WHERE processed = false
      AND NOT (coalesce(gender = 'unknown', false) OR coalesce(region = 'undefined', false)
               OR coalesce(income = 'unknown', false))
      AND id NOT IN (SELECT id FROM silver_events UNION ALL SELECT id FROM silver_rejects)),
before AS (
    SELECT advertiser,
           (count(*) FILTER (WHERE event_name = 'Click'))::DOUBLE
               / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS ctr,
           (count(*) FILTER (WHERE event_name = 'Downstream Conversion'))::DOUBLE
               / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS conversion_rate
    FROM silver_events GROUP BY advertiser),
after AS (
    SELECT advertiser,
           (count(*) FILTER (WHERE event_name = 'Click'))::DOUBLE
               / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS ctr,
           (count(*) FILTER (WHERE event_name = 'Downstream Conversion'))::DOUBLE
               / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS conversion_rate
    FROM silver_after GROUP BY advertiser),
keys AS (SELECT advertiser FROM before UNION SELECT advertiser FROM after)
SELECT k.advertiser, b.ctr AS ctr_before, a.ctr AS ctr_after, a.ctr - b.ctr AS ctr_change,
       b.conversion_rate AS conversion_rate_before, a.conversion_rate AS conversion_rate_after,
       (SELECT count(*) FROM before x WHERE x.advertiser IS NOT DISTINCT FROM k.advertiser) = 0 AS new_advertiser
FROM keys k
LEFT JOIN before b ON b.advertiser IS NOT DISTINCT FROM k.advertiser
LEFT JOIN after a ON a.advertiser IS NOT DISTINCT FROM k.advertiser
