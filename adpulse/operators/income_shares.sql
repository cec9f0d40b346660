-- Each income band's share of the five banded counts.
WITH c AS (
    SELECT advertiser,
           count(*) FILTER (WHERE income = '25k and below') AS a,
           count(*) FILTER (WHERE income = '25k - 50k') AS b,
           count(*) FILTER (WHERE income = '50k - 75k') AS c,
           count(*) FILTER (WHERE income = '75k - 99k') AS d,
           count(*) FILTER (WHERE income = '100k+') AS e
    FROM silver_events GROUP BY advertiser)
SELECT advertiser,
       a::DOUBLE / nullif(a + b + c + d + e, 0) AS income_25k_below_rate,
       b::DOUBLE / nullif(a + b + c + d + e, 0) AS income_25k_50k_rate,
       c::DOUBLE / nullif(a + b + c + d + e, 0) AS income_50k_75k_rate,
       d::DOUBLE / nullif(a + b + c + d + e, 0) AS income_75k_99k_rate,
       e::DOUBLE / nullif(a + b + c + d + e, 0) AS income_100k_above_rate
FROM c
