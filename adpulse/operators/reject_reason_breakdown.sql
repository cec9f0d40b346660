-- Rows failing the cleaning rule per advertiser, by reason.
SELECT advertiser,
       count(*) AS rows,
       count(*) FILTER (WHERE gender = 'unknown' OR region = 'undefined' OR income = 'unknown') AS rejected,
       count(*) FILTER (WHERE gender = 'unknown') AS gender_unknown,
       count(*) FILTER (WHERE region = 'undefined') AS region_undefined,
       count(*) FILTER (WHERE income = 'unknown') AS income_unknown,
       (count(*) FILTER (WHERE gender = 'unknown' OR region = 'undefined' OR income = 'unknown'))::DOUBLE
           / count(*) AS reject_share
FROM bronze_events
GROUP BY advertiser
