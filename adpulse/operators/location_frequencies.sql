-- Accepted rows per advertiser and non-NULL location.
SELECT advertiser, location, count(*) AS events
FROM silver_events WHERE location IS NOT NULL
GROUP BY advertiser, location
