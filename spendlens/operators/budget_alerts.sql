-- The first run after which a campaign's spend in a month is above its budget, having been at or
-- below it before. {normalize} is the query of typed record files. Every stored or reported value
-- of a key holds from its run until the next report of that key; a month's spend after a run is
-- the sum of the values that hold then.
WITH n AS ({normalize}), bad AS (
  SELECT batch_id FROM n GROUP BY batch_id HAVING NOT bool_and(valid)
  UNION SELECT batch_id FROM n GROUP BY batch_id, campaign_id, adset_id, ad_id, date HAVING count(*) > 1
), numbered AS (
  SELECT batch_id, row_number() OVER (ORDER BY started_at, batch_id) AS run FROM sync_runs
), stored AS (
  SELECT campaign_id, adset_id, ad_id, date, sum(coalesce(spend, 0)) AS spend, count(*) AS copies FROM ad_insights GROUP BY ALL
), held AS (
  SELECT campaign_id, adset_id, ad_id, date, 0 AS run, spend FROM stored
  UNION ALL
  SELECT n.campaign_id, n.adset_id, n.ad_id, n.date, r.run, coalesce(n.spend, 0) * coalesce(s.copies, 1)
  FROM n JOIN numbered AS r ON r.batch_id = n.batch_id
  LEFT JOIN stored AS s ON s.campaign_id = n.campaign_id AND s.date = n.date
    AND s.adset_id IS NOT DISTINCT FROM n.adset_id AND s.ad_id IS NOT DISTINCT FROM n.ad_id
  WHERE n.batch_id NOT IN (SELECT batch_id FROM bad)
), spans AS (
  SELECT campaign_id, CAST(date_trunc('month', date) AS DATE) AS month, run, spend,
         coalesce(lead(run) OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY run), 1000000000) AS until
  FROM held
), points AS (
  SELECT DISTINCT campaign_id, month, run FROM spans
), totals AS (
  SELECT p.campaign_id, p.month, p.run, sum(s.spend) AS spend
  FROM points AS p JOIN spans AS s ON s.campaign_id = p.campaign_id AND s.month = p.month AND s.run <= p.run AND p.run < s.until
  GROUP BY ALL
), steps AS (
  SELECT *, coalesce(lag(spend) OVER (PARTITION BY campaign_id, month ORDER BY run), 0) AS before FROM totals
), budgets AS (
  SELECT campaign_id, month, CAST(sum(budget) AS DECIMAL(22,2)) AS budget FROM campaign_budgets GROUP BY ALL HAVING sum(budget) > 0
)
SELECT campaign_id, month, r.batch_id, budget, CAST(spend AS DECIMAL(22,2)) AS spend
FROM steps JOIN budgets USING (campaign_id, month) JOIN numbered AS r USING (run)
WHERE before <= budget AND spend > budget
QUALIFY row_number() OVER (PARTITION BY campaign_id, month ORDER BY run) = 1
