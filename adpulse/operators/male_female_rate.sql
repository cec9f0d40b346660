-- Male to female ratio per advertiser.
WITH c AS (
    SELECT advertiser,
           count(*) FILTER (WHERE gender = 'Male') AS male,
           count(*) FILTER (WHERE gender = 'Female') AS female
    FROM silver_events GROUP BY advertiser)
SELECT advertiser, male, female, male::DOUBLE / nullif(female, 0) AS male_female_rate
FROM c
