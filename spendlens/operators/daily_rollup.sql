-- Daily rollup of ad_insights: sums per date, then click-through rate and cost per
-- click rounded half away from zero with integer arithmetic (DuckDB would divide
-- decimals as doubles).
SELECT date,
       CAST(sum(spend) AS DECIMAL(22,2)) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversions) AS BIGINT) AS conversions,
       CASE WHEN sum(impressions) > 0
            THEN CAST(sign(sum(clicks)) * ((20000 * abs(CAST(sum(clicks) AS HUGEINT)) + sum(impressions)) // (2 * sum(impressions))) AS DECIMAL(38,0)) / 100
            ELSE 0 END::DECIMAL(24,2) AS ctr,
       CASE WHEN sum(clicks) > 0
            THEN CAST(sign(sum(spend)) * ((2 * abs(CAST(sum(spend) * 100 AS HUGEINT)) + sum(clicks)) // (2 * sum(clicks))) AS DECIMAL(38,0)) / 100
            ELSE 0 END::DECIMAL(24,2) AS cpc
FROM ad_insights
GROUP BY date
