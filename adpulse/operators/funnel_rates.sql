-- Funnel counts and rates per advertiser; a zero denominator gives NULL.
WITH c AS (
    SELECT advertiser,
           count(*) FILTER (WHERE event_name = 'Click') AS clicks,
           count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
           count(*) FILTER (WHERE event_name = 'Downstream Conversion') AS conversions
    FROM silver_events GROUP BY advertiser)
SELECT advertiser, clicks, impressions, conversions,
       clicks::DOUBLE / nullif(impressions, 0) AS ctr,
       conversions::DOUBLE / nullif(impressions, 0) AS conversion_rate,
       conversions::DOUBLE / nullif(clicks, 0) AS conversion_click_rate
FROM c
