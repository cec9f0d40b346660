-- Most frequent non-NULL campaign per advertiser, ties to the smallest.
WITH adv AS (SELECT DISTINCT advertiser FROM silver_events),
     ranked AS (
    SELECT advertiser, campaign, events,
           row_number() OVER (PARTITION BY advertiser ORDER BY events DESC, campaign ASC) AS rn
    FROM (SELECT advertiser, campaign, count(*) AS events
          FROM silver_events WHERE campaign IS NOT NULL
          GROUP BY advertiser, campaign))
SELECT adv.advertiser, r.campaign, CAST(r.campaign AS VARCHAR) AS campaign_most_engaged,
       coalesce(r.events, 0) AS events
FROM adv LEFT JOIN ranked r
  ON adv.advertiser IS NOT DISTINCT FROM r.advertiser AND r.rn = 1
