-- Clicks, impressions, conversions and all other rows per advertiser.
SELECT advertiser,
       count(*) FILTER (WHERE event_name = 'Click') AS clicks,
       count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'Downstream Conversion') AS conversions,
       count(*) FILTER (WHERE event_name IS NULL
                        OR event_name NOT IN ('Click', 'Impression', 'Downstream Conversion')) AS other_events
FROM silver_events
GROUP BY advertiser
