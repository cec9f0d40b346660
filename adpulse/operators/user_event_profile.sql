-- Activity summary of every known user.
SELECT user_id,
       count(*) AS events,
       count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'Click') AS clicks,
       count(*) FILTER (WHERE event_name = 'Downstream Conversion') AS conversions,
       count(DISTINCT advertiser) AS advertisers,
       min(cleaning_time) AS first_seen,
       max(cleaning_time) AS last_seen
FROM silver_events
WHERE user_id IS NOT NULL
GROUP BY user_id
