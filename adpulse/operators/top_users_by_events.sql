-- The 100 most active users and their share of all rows with a user.
WITH u AS (
    SELECT user_id, count(*) AS events, count(DISTINCT advertiser) AS advertisers
    FROM silver_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank,
           user_id, events, advertisers,
           events::DOUBLE / (SELECT count(*) FROM silver_events WHERE user_id IS NOT NULL) AS share
    FROM u)
WHERE rank <= 100
