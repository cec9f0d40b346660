-- Records, bytes and offset range per partition and producer hour.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" IS NULL AS null_key,
                  coalesce(octet_length("value"), 0) AS bytes, "timestamp"
           FROM ad_messages)
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       CAST(sum(bytes) AS BIGINT) AS value_bytes, count(*) FILTER (WHERE null_key) AS null_keys,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM r GROUP BY 1, 2, 3
