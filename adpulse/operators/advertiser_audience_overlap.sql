-- Advertiser pairs sharing at least 20 distinct users (brute force).
WITH aud AS (
    SELECT DISTINCT advertiser, user_id FROM silver_events
    WHERE advertiser IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT advertiser, count(*) AS users FROM aud GROUP BY advertiser),
pairs AS (
    SELECT x.advertiser AS advertiser_a, y.advertiser AS advertiser_b, count(*) AS shared
    FROM aud x JOIN aud y ON x.user_id = y.user_id AND x.advertiser < y.advertiser
    GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.advertiser_a, p.advertiser_b, p.shared, sa.users AS users_a, sb.users AS users_b,
       p.shared::DOUBLE / (sa.users + sb.users - p.shared) AS jaccard
FROM pairs p
JOIN sizes sa ON sa.advertiser = p.advertiser_a
JOIN sizes sb ON sb.advertiser = p.advertiser_b
