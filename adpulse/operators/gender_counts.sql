-- Male, female and all other rows per advertiser.
SELECT advertiser,
       count(*) FILTER (WHERE gender = 'Male') AS male,
       count(*) FILTER (WHERE gender = 'Female') AS female,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('Male', 'Female')) AS other_gender
FROM silver_events
GROUP BY advertiser
