-- Most frequent non-NULL location per advertiser, ties to the smallest.
WITH adv AS (SELECT DISTINCT advertiser FROM silver_events),
     ranked AS (
    SELECT advertiser, location, events,
           row_number() OVER (PARTITION BY advertiser ORDER BY events DESC, location ASC) AS rn
    FROM (SELECT advertiser, location, count(*) AS events
          FROM silver_events WHERE location IS NOT NULL
          GROUP BY advertiser, location))
SELECT adv.advertiser, r.location AS city_most_engaged, coalesce(r.events, 0) AS events
FROM adv LEFT JOIN ranked r
  ON adv.advertiser IS NOT DISTINCT FROM r.advertiser AND r.rn = 1
