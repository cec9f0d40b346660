-- NULL, empty and blank counts for every bronze column.
SELECT 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
       0 AS empties, 0 AS blanks, (count(*) FILTER (WHERE id IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL), 0, 0,
       (count(*) FILTER (WHERE user_id IS NULL))::DOUBLE / count(*)
FROM bronze_events
UNION ALL
SELECT 'event_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE event_name IS NULL) AS nulls,
       count(*) FILTER (WHERE event_name = '') AS empties,
       count(*) FILTER (WHERE regexp_matches(event_name, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks,
       (count(*) FILTER (WHERE event_name IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'advertiser' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE advertiser IS NULL) AS nulls,
       count(*) FILTER (WHERE advertiser = '') AS empties,
       count(*) FILTER (WHERE regexp_matches(advertiser, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks,
       (count(*) FILTER (WHERE advertiser IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'campaign', count(*), count(*) FILTER (WHERE campaign IS NULL), 0, 0,
       (count(*) FILTER (WHERE campaign IS NULL))::DOUBLE / count(*)
FROM bronze_events
UNION ALL
SELECT 'gender' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE gender IS NULL) AS nulls,
       count(*) FILTER (WHERE gender = '') AS empties,
       count(*) FILTER (WHERE regexp_matches(gender, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks,
       (count(*) FILTER (WHERE gender IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'income' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE income IS NULL) AS nulls,
       count(*) FILTER (WHERE income = '') AS empties,
       count(*) FILTER (WHERE regexp_matches(income, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks,
       (count(*) FILTER (WHERE income IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'page_url' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE page_url IS NULL) AS nulls,
       count(*) FILTER (WHERE page_url = '') AS empties,
       count(*) FILTER (WHERE regexp_matches(page_url, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks,
       (count(*) FILTER (WHERE page_url IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'region' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE region IS NULL) AS nulls,
       count(*) FILTER (WHERE region = '') AS empties,
       count(*) FILTER (WHERE regexp_matches(region, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks,
       (count(*) FILTER (WHERE region IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE country IS NULL) AS nulls,
       count(*) FILTER (WHERE country = '') AS empties,
       count(*) FILTER (WHERE regexp_matches(country, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blanks,
       (count(*) FILTER (WHERE country IS NULL))::DOUBLE / count(*) AS null_share
FROM bronze_events
UNION ALL
SELECT 'ingestion_time', count(*), count(*) FILTER (WHERE ingestion_time IS NULL), 0, 0,
       (count(*) FILTER (WHERE ingestion_time IS NULL))::DOUBLE / count(*)
FROM bronze_events
UNION ALL
SELECT 'processed', count(*), count(*) FILTER (WHERE processed IS NULL), 0, 0,
       (count(*) FILTER (WHERE processed IS NULL))::DOUBLE / count(*)
FROM bronze_events
