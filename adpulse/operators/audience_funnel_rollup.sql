-- Click-through by advertiser, gender, income and gender x income.
SELECT CASE grouping(gender, income)
           WHEN 3 THEN 'advertiser' WHEN 1 THEN 'gender'
           WHEN 2 THEN 'income' ELSE 'gender_income' END AS level,
       advertiser, gender, income,
       count(*) FILTER (WHERE event_name = 'Impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'Click') AS clicks,
       (count(*) FILTER (WHERE event_name = 'Click'))::DOUBLE
           / nullif(count(*) FILTER (WHERE event_name = 'Impression'), 0) AS ctr
FROM silver_events
GROUP BY GROUPING SETS ((advertiser), (advertiser, gender), (advertiser, income),
                        (advertiser, gender, income))
