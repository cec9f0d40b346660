-- Accepted rows per advertiser and non-NULL campaign.
SELECT advertiser, campaign, count(*) AS events
FROM silver_events WHERE campaign IS NOT NULL
GROUP BY advertiser, campaign
