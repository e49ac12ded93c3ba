-- Days on which a campaign's spend was more than 5 spreads from the median of its 30 days before.
-- Spend is in cents; medians are kept as sums of the middle two values.
WITH daily AS (
  SELECT campaign_id, date, CAST(sum(spend) * 100 AS HUGEINT) AS cents FROM ad_insights
  GROUP BY ALL HAVING sum(spend) IS NOT NULL
), past AS (
  SELECT d.campaign_id, d.date, d.cents, list_sort(list(p.cents)) AS known
  FROM daily AS d JOIN daily AS p ON p.campaign_id = d.campaign_id AND p.date BETWEEN d.date - 30 AND d.date - 1
  GROUP BY ALL HAVING count(*) >= 7
), usual AS (
  SELECT *, known[(len(known) + 1) // 2] + known[len(known) // 2 + 1] AS usual2 FROM past
), off AS (
  SELECT *, list_sort(list_transform(known, lambda x: abs(2 * x - usual2))) AS away FROM usual
), spread AS (
  SELECT *, away[(len(away) + 1) // 2] + away[len(away) // 2 + 1] AS spread4 FROM off
)
SELECT campaign_id, date, CAST(CAST(cents AS DECIMAL(24,0)) / 100 AS DECIMAL(22,2)) AS spend,
       CAST(usual2 AS DOUBLE) / 200 AS usual, CAST(spread4 AS DOUBLE) / 400 AS spread
FROM spread WHERE 2 * abs(2 * cents - usual2) > 5 * spread4
