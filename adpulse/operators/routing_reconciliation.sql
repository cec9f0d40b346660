-- Every discrepancy between bronze and the two routed tables.
WITH routed AS (
    SELECT *, 'silver_events' AS table_name FROM silver_events
    UNION ALL SELECT *, 'silver_rejects' FROM silver_rejects),
j AS (
    SELECT r.id, r.table_name, b.id AS b_id, b.processed,
           coalesce(b.gender = 'unknown', false) OR coalesce(b.region = 'undefined', false)
               OR coalesce(b.income = 'unknown', false) AS b_rejected,
           (r.user_id IS DISTINCT FROM b.user_id OR r.event_name IS DISTINCT FROM b.event_name
            OR r.advertiser IS DISTINCT FROM b.advertiser OR r.campaign IS DISTINCT FROM b.campaign
            OR r.gender IS DISTINCT FROM b.gender OR r.income IS DISTINCT FROM b.income
            OR r.page_url IS DISTINCT FROM b.page_url) AS fields_differ,
           r.location IS DISTINCT FROM (b.region || CASE WHEN r.table_name = 'silver_rejects'
                                                       THEN '-' ELSE ' - ' END || b.country) AS loc_differs
    FROM routed r LEFT JOIN bronze_events b ON r.id = b.id)
SELECT id, 'orphan' AS issue, table_name FROM j WHERE b_id IS NULL
UNION ALL SELECT id, 'unprocessed_routed', table_name FROM j
    WHERE b_id IS NOT NULL AND NOT coalesce(processed, false)
UNION ALL SELECT id, 'wrong_table', table_name FROM j
    WHERE b_id IS NOT NULL AND b_rejected <> (table_name = 'silver_rejects')
UNION ALL SELECT id, 'field_mismatch', table_name FROM j WHERE b_id IS NOT NULL AND fields_differ
UNION ALL SELECT id, 'location_mismatch', table_name FROM j WHERE b_id IS NOT NULL AND loc_differs
UNION ALL SELECT DISTINCT id, 'both', table_name FROM routed
    WHERE id IN (SELECT id FROM routed GROUP BY id HAVING count(DISTINCT table_name) > 1)
UNION ALL SELECT id, 'missing', NULL FROM bronze_events
    WHERE processed = true AND id NOT IN (SELECT id FROM routed WHERE id IS NOT NULL)
