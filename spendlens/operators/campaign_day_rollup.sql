-- Shared campaign-by-day aggregate of ad_insights.
SELECT campaign_id, campaign_name, date,
       CAST(sum(spend) AS DECIMAL(22,2)) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversions) AS BIGINT) AS conversions,
       count(*) AS rows
FROM ad_insights
GROUP BY campaign_id, campaign_name, date
