-- Event ids packed from the record position: partition in bits 40-55, offset in bits 0-39.
SELECT DISTINCT topic, "partition", "offset",
       (CAST("partition" AS BIGINT) << 40) | "offset" AS id
FROM ad_messages
