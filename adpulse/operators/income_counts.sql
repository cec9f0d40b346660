-- Rows in each of the five income bands, and all other rows, per advertiser.
SELECT advertiser,
       count(*) FILTER (WHERE income = '25k and below') AS income_25k_below,
       count(*) FILTER (WHERE income = '25k - 50k') AS income_25k_50k,
       count(*) FILTER (WHERE income = '50k - 75k') AS income_50k_75k,
       count(*) FILTER (WHERE income = '75k - 99k') AS income_75k_99k,
       count(*) FILTER (WHERE income = '100k+') AS income_100k_above,
       count(*) FILTER (WHERE income IS NULL OR income NOT IN
           ('25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+')) AS other_income
FROM silver_events
GROUP BY advertiser
