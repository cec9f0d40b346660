-- Distinct users, clicking users and converting users per advertiser.
SELECT advertiser,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'Click') AS clickers,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'Downstream Conversion') AS converters
FROM silver_events
GROUP BY advertiser
