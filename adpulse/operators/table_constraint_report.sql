-- NULL ids, repeated ids and strings over 255 characters in the three tables.
WITH t AS (
    SELECT 'bronze_events' AS table_name, id,
           [{'c': 'event_name', 'l': length(event_name)}, {'c': 'advertiser', 'l': length(advertiser)},
            {'c': 'gender', 'l': length(gender)}, {'c': 'income', 'l': length(income)},
            {'c': 'page_url', 'l': length(page_url)}, {'c': 'region', 'l': length(region)},
            {'c': 'country', 'l': length(country)}] AS lens
    FROM bronze_events
    UNION ALL
    SELECT 'silver_events', id,
           [{'c': 'event_name', 'l': length(event_name)}, {'c': 'advertiser', 'l': length(advertiser)},
            {'c': 'gender', 'l': length(gender)}, {'c': 'income', 'l': length(income)},
            {'c': 'page_url', 'l': length(page_url)}, {'c': 'location', 'l': length(location)}]
    FROM silver_events
    UNION ALL
    SELECT 'silver_rejects', id,
           [{'c': 'event_name', 'l': length(event_name)}, {'c': 'advertiser', 'l': length(advertiser)},
            {'c': 'gender', 'l': length(gender)}, {'c': 'income', 'l': length(income)},
            {'c': 'page_url', 'l': length(page_url)}, {'c': 'location', 'l': length(location)}]
    FROM silver_rejects)
SELECT table_name, 'null_id' AS violation, NULL::BIGINT AS id, NULL::VARCHAR AS column_name,
       NULL::INTEGER AS length, count(*) AS count_rows
FROM t WHERE id IS NULL GROUP BY table_name
UNION ALL
SELECT table_name, 'duplicate_id', id, NULL, NULL, count(*)
FROM t WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1
UNION ALL
SELECT table_name, 'too_long', id, x.c, CAST(x.l AS INTEGER), 1
FROM (SELECT table_name, id, unnest(lens) AS x FROM t)
WHERE x.l > 255
