-- Keys with a NULL ad set or ad (NULL equal to NULL) stored more than once.
SELECT campaign_id, adset_id, ad_id, date, count(*) AS copies, CAST(sum(spend) AS DECIMAL(22,2)) AS spend_total
FROM ad_insights
WHERE adset_id IS NULL OR ad_id IS NULL
GROUP BY campaign_id, adset_id, ad_id, date
HAVING count(*) > 1
