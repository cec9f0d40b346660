-- Funnel counts and click-through per advertiser and location.
SELECT advertiser, location,
       count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'Click') AS clicks,
       count(*) FILTER (WHERE event_name = 'Downstream Conversion') AS conversions,
       (count(*) FILTER (WHERE event_name = 'Click'))::DOUBLE
           / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS ctr
FROM silver_events
GROUP BY advertiser, location
