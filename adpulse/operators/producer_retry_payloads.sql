-- Byte-equal (topic, partition, key, value) sent at two or more offsets.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp"
           FROM ad_messages WHERE octet_length("value") > 0)
SELECT topic, "partition", min("offset") AS first_offset, list_sort(list("offset")) AS offsets,
       count(*) AS n_records,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_seconds
FROM r GROUP BY topic, "partition", "key", "value" HAVING count(*) >= 2
