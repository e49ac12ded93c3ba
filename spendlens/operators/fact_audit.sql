-- Stored fact rows breaking each basic data rule.
SELECT 'null_spend' AS rule, count(*) FILTER (WHERE spend IS NULL) AS rows FROM ad_insights
UNION ALL SELECT 'null_impressions', count(*) FILTER (WHERE impressions IS NULL) FROM ad_insights
UNION ALL SELECT 'null_clicks', count(*) FILTER (WHERE clicks IS NULL) FROM ad_insights
UNION ALL SELECT 'null_conversions', count(*) FILTER (WHERE conversions IS NULL) FROM ad_insights
UNION ALL SELECT 'negative_metric', count(*) FILTER (WHERE spend < 0 OR impressions < 0 OR clicks < 0
                                                    OR conversions < 0 OR reach < 0) FROM ad_insights
UNION ALL SELECT 'clicks_above_impressions', count(*) FILTER (WHERE clicks > impressions) FROM ad_insights
UNION ALL SELECT 'repeated_key', CAST(coalesce(sum(c), 0) AS BIGINT) FROM (
  SELECT count(*) AS c FROM ad_insights
  WHERE campaign_id IS NOT NULL AND adset_id IS NOT NULL AND ad_id IS NOT NULL AND date IS NOT NULL
  GROUP BY campaign_id, adset_id, ad_id, date HAVING count(*) > 1
) AS k
