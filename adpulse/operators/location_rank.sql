-- Locations of each advertiser ranked by rows, ties by location.
SELECT advertiser, location, events,
       CAST(row_number() OVER (PARTITION BY advertiser ORDER BY events DESC, location ASC) AS INTEGER) AS rank
FROM (SELECT advertiser, location, count(*) AS events
      FROM silver_events WHERE location IS NOT NULL
      GROUP BY advertiser, location)
