-- Campaign rollup of ad_insights: lifetime sums per campaign id and exact name,
-- ratios from the sums, first and last date.
SELECT campaign_id, campaign_name,
       CAST(sum(spend) AS DECIMAL(22,2)) AS total_spend,
       CAST(sum(impressions) AS BIGINT) AS total_impressions,
       CAST(sum(clicks) AS BIGINT) AS total_clicks,
       CAST(sum(conversions) AS BIGINT) AS total_conversions,
       CASE WHEN sum(impressions) > 0
            THEN CAST(sign(sum(clicks)) * ((20000 * abs(CAST(sum(clicks) AS HUGEINT)) + sum(impressions)) // (2 * sum(impressions))) AS DECIMAL(38,0)) / 100
            ELSE 0 END::DECIMAL(24,2) AS ctr,
       CASE WHEN sum(clicks) > 0
            THEN CAST(sign(sum(spend)) * ((2 * abs(CAST(sum(spend) * 100 AS HUGEINT)) + sum(clicks)) // (2 * sum(clicks))) AS DECIMAL(38,0)) / 100
            ELSE 0 END::DECIMAL(24,2) AS cpc,
       min(date) AS first_date,
       max(date) AS last_date
FROM ad_insights
GROUP BY campaign_id, campaign_name
