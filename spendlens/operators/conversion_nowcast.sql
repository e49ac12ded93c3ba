-- Reported and expected final conversions per campaign and day, from daily syncs. {extract} is
-- the query of typed records as the load jobs take them, {report} that of run outcomes.
WITH reports AS (
  SELECT r.campaign_id, r.adset_id, r.ad_id, r.date, coalesce(r.conversions, 0) AS n, s.as_of - r.date AS lag, (s.started_at, s.batch_id) AS run
  FROM ({extract}) AS r JOIN sync_runs AS s ON s.batch_id = r.batch_id
  WHERE s.kind = 'sync' AND r.campaign_id IS NOT NULL AND r.adset_id IS NOT NULL AND r.ad_id IS NOT NULL AND s.as_of >= r.date
    AND s.batch_id IN (SELECT batch_id FROM ({report}) AS report WHERE outcome = 'loaded')
), by_lag AS (
  SELECT * FROM reports QUALIFY run = max(run) OVER (PARTITION BY campaign_id, adset_id, ad_id, date, lag)
), growth AS (
  SELECT e.lag, CASE WHEN sum(e.n) > 0 AND sum(f.n) > 0 THEN sum(f.n) / sum(e.n) ELSE 1 END AS factor
  FROM by_lag AS e JOIN by_lag AS f USING (campaign_id, adset_id, ad_id, date) WHERE f.lag = 3 AND e.lag < 3 GROUP BY e.lag
), latest AS (
  SELECT * FROM reports QUALIFY run = max(run) OVER (PARTITION BY campaign_id, adset_id, ad_id, date)
)
SELECT campaign_id, date, CAST(sum(n) AS BIGINT) AS reported, CAST(sum(n * coalesce(factor, 1)) AS DOUBLE) AS expected
FROM latest LEFT JOIN growth USING (lag) GROUP BY ALL
