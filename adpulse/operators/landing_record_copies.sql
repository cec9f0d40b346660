-- Records stored more than once in the landing table.
SELECT topic, "partition", "offset", count(*) AS copies
FROM ad_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
