-- Records of all loaded runs, whichever way they landed: account, run, its start and the key.
-- {report} is the query of run outcomes, {chain} that of page records and {positions} that of
-- column-batch positions. Backfills that start after they end load nothing.
SELECT s.account_id, s.batch_id, s.started_at, r.campaign_id, r.adset_id, r.ad_id, CAST(r.day AS DATE) AS date
FROM (
  SELECT batch_id, 'records' AS landed_as, campaign_id, adset_id, ad_id, date_start AS day FROM insight_records
  UNION ALL SELECT batch_id, 'pages', campaign_id, adset_id, ad_id, date_start FROM ({chain}) AS chain
  UNION ALL SELECT batch_id, 'columns', campaign_id, adset_id, ad_id, date FROM ({positions}) AS positions
) AS r
JOIN sync_runs AS s ON s.batch_id = r.batch_id AND s.landed_as = r.landed_as
WHERE s.batch_id IN (SELECT batch_id FROM ({report}) AS report WHERE outcome = 'loaded')
  AND NOT (s.kind = 'backfill' AND s.since > s.until)
