-- Keys that later loaded runs of the account over the same date no longer report. {records}
-- is the query of all loaded runs' records, {report} that of run outcomes.
WITH last AS (
  SELECT account_id, campaign_id, adset_id, ad_id, date, max((started_at, batch_id)) AS run
  FROM ({records}) AS r GROUP BY ALL
), loaded AS (
  SELECT * FROM sync_runs WHERE batch_id IN (SELECT batch_id FROM ({report}) AS report WHERE outcome = 'loaded')
)
SELECT l.account_id, l.campaign_id, l.adset_id, l.ad_id, l.date, l.run[2] AS last_batch_id, count(*) AS missed_by
FROM last AS l JOIN loaded AS s
  ON s.account_id = l.account_id AND l.date BETWEEN s.since AND s.until AND (s.started_at, s.batch_id) > l.run
GROUP BY ALL
