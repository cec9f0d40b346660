-- Rows per raw value of the categorical bronze columns, and whether the rules use it.
WITH v AS (
    SELECT 'event_name' AS column_name, event_name AS value FROM bronze_events
    UNION ALL SELECT 'gender', gender FROM bronze_events
    UNION ALL SELECT 'income', income FROM bronze_events
    UNION ALL SELECT 'country', country FROM bronze_events)
SELECT column_name, value, count(*) AS rows,
       coalesce(CASE column_name
           WHEN 'event_name' THEN value IN ('Click', 'Impression', 'Downstream Conversion')
           WHEN 'gender' THEN value IN ('Male', 'Female', 'unknown')
           WHEN 'income' THEN value IN ('25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+', 'unknown')
           ELSE regexp_full_match(value, '[A-Z]{2}') END, false) AS recognised
FROM v
GROUP BY column_name, value
