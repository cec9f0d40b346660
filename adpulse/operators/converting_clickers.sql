-- Clicking users per advertiser and how many of them also converted.
WITH f AS (
    SELECT advertiser, user_id,
           bool_or(event_name = 'Click') AS clicked,
           bool_or(event_name = 'Downstream Conversion') AS converted
    FROM silver_events
    WHERE user_id IS NOT NULL AND advertiser IS NOT NULL
    GROUP BY advertiser, user_id)
SELECT advertiser,
       count(*) FILTER (WHERE clicked) AS clickers,
       count(*) FILTER (WHERE clicked AND converted) AS converting_clickers,
       (count(*) FILTER (WHERE clicked AND converted))::DOUBLE
           / nullif(count(*) FILTER (WHERE clicked), 0) AS share
FROM f
GROUP BY advertiser
