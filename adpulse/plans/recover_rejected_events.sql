-- Rejects that pass the rule with the gender and income their users mostly have.
WITH genders AS (
    SELECT user_id, gender AS usual_gender FROM silver_events
    WHERE user_id IS NOT NULL AND gender IN ('Male', 'Female')
    GROUP BY user_id, gender
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, gender) = 1),
incomes AS (
    SELECT user_id, income AS usual_income FROM silver_events
    WHERE user_id IS NOT NULL
      AND income IN ('25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+')
    GROUP BY user_id, income
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, income) = 1),
completed AS (
    SELECT r.* REPLACE (
               CASE WHEN r.gender = 'unknown' THEN coalesce(usual_gender, r.gender) ELSE r.gender END AS gender,
               CASE WHEN r.income = 'unknown' THEN coalesce(usual_income, r.income) ELSE r.income END AS income,
               b.region || ' - ' || b.country AS location,
               (SELECT max(ingestion_time) FROM bronze_events) AS cleaning_time,
               false AS processed),
           b.region
    FROM silver_rejects r
    JOIN bronze_events b ON b.id = r.id
    LEFT JOIN genders g ON g.user_id = r.user_id
    LEFT JOIN incomes i ON i.user_id = r.user_id
    WHERE r.id NOT IN (SELECT id FROM silver_events))
SELECT * EXCLUDE (region) FROM completed
WHERE NOT coalesce(gender = 'unknown', false)
  AND NOT coalesce(region = 'undefined', false)
  AND NOT coalesce(income = 'unknown', false)
