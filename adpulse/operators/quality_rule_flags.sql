-- The cleaning rule's verdict and failing tests for every bronze row.
WITH f AS (
    SELECT id,
           coalesce(gender = 'unknown', false) AS g,
           coalesce(region = 'undefined', false) AS r,
           coalesce(income = 'unknown', false) AS i
    FROM bronze_events)
SELECT id, g OR r OR i AS reject,
       list_filter([CASE WHEN g THEN 'gender_unknown' END,
                    CASE WHEN r THEN 'region_undefined' END,
                    CASE WHEN i THEN 'income_unknown' END], lambda x: x IS NOT NULL) AS reasons
FROM f
