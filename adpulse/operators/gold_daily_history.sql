-- The gold KPIs over all rows cleaned by the end of each day with cleaning runs.
WITH days AS (SELECT DISTINCT CAST(cleaning_time AS DATE) AS day FROM silver_events),
seen AS (
    SELECT d.day, s.* FROM days d
    JOIN silver_events s ON CAST(s.cleaning_time AS DATE) <= d.day),
counts AS (
    SELECT day, advertiser,
           count(*) FILTER (WHERE event_name = 'Click') AS clicks,
           count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
           count(*) FILTER (WHERE event_name = 'Downstream Conversion') AS conversions,
           count(*) FILTER (WHERE gender = 'Male') AS male,
           count(*) FILTER (WHERE gender = 'Female') AS female,
           count(*) FILTER (WHERE income = '25k and below') AS a,
           count(*) FILTER (WHERE income = '25k - 50k') AS b,
           count(*) FILTER (WHERE income = '50k - 75k') AS c,
           count(*) FILTER (WHERE income = '75k - 99k') AS d,
           count(*) FILTER (WHERE income = '100k+') AS e
    FROM seen GROUP BY day, advertiser),
loc AS (
    SELECT day, advertiser, location FROM (
        SELECT day, advertiser, location, row_number() OVER (
            PARTITION BY day, advertiser ORDER BY count(*) DESC, location) AS rn
        FROM seen WHERE location IS NOT NULL GROUP BY day, advertiser, location)
    WHERE rn = 1),
camp AS (
    SELECT day, advertiser, campaign FROM (
        SELECT day, advertiser, campaign, row_number() OVER (
            PARTITION BY day, advertiser ORDER BY count(*) DESC, campaign) AS rn
        FROM seen WHERE campaign IS NOT NULL GROUP BY day, advertiser, campaign)
    WHERE rn = 1)
SELECT c.day, c.advertiser,
       c.clicks::DOUBLE / nullif(c.impressions, 0) AS ctr,
       c.conversions::DOUBLE / nullif(c.impressions, 0) AS conversion_rate,
       c.conversions::DOUBLE / nullif(c.clicks, 0) AS conversion_click_rate,
       CASE WHEN c.advertiser IS NOT NULL THEN c.male::DOUBLE / nullif(c.female, 0) END AS male_female_rate,
       CASE WHEN c.advertiser IS NOT NULL THEN c.b::DOUBLE / nullif(c.a + c.b + c.c + c.d + c.e, 0) END AS income_25k_50k_rate,
       CASE WHEN c.advertiser IS NOT NULL THEN c.a::DOUBLE / nullif(c.a + c.b + c.c + c.d + c.e, 0) END AS income_25k_below_rate,
       CASE WHEN c.advertiser IS NOT NULL THEN c.c::DOUBLE / nullif(c.a + c.b + c.c + c.d + c.e, 0) END AS income_50k_75k_rate,
       CASE WHEN c.advertiser IS NOT NULL THEN c.d::DOUBLE / nullif(c.a + c.b + c.c + c.d + c.e, 0) END AS income_75k_99k_rate,
       CASE WHEN c.advertiser IS NOT NULL THEN c.e::DOUBLE / nullif(c.a + c.b + c.c + c.d + c.e, 0) END AS income_100k_above_rate,
       loc.location AS city_most_engaged,
       CAST(camp.campaign AS VARCHAR) AS campaign_most_engaged
FROM counts c
LEFT JOIN loc ON c.advertiser = loc.advertiser AND c.day = loc.day
LEFT JOIN camp ON c.advertiser = camp.advertiser AND c.day = camp.day
