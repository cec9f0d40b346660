-- Funnel counts and rates per advertiser and campaign.
SELECT advertiser, campaign,
       count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'Click') AS clicks,
       count(*) FILTER (WHERE event_name = 'Downstream Conversion') AS conversions,
       (count(*) FILTER (WHERE event_name = 'Click'))::DOUBLE
           / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS ctr,
       (count(*) FILTER (WHERE event_name = 'Downstream Conversion'))::DOUBLE
           / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS conversion_rate
FROM silver_events
GROUP BY advertiser, campaign
