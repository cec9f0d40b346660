-- The 20 advertisers with the most accepted impressions.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY impressions DESC, advertiser ASC) AS INTEGER) AS rank,
           advertiser, impressions, clicks,
           clicks::DOUBLE / nullif(impressions, 0) AS ctr
    FROM (SELECT advertiser,
                 count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
                 count(*) FILTER (WHERE event_name = 'Click') AS clicks
          FROM silver_events WHERE advertiser IS NOT NULL GROUP BY advertiser))
WHERE rank <= 20
