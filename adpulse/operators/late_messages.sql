-- Records lagging the greatest earlier timestamp of their partition by over 10 minutes.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM ad_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 600
