-- The latest usable record of each key in rejected runs that no later loaded run reported.
-- {extract} is the query of typed records, {report} that of run outcomes.
WITH records AS (
  SELECT r.*, s.started_at, o.outcome FROM ({extract}) AS r
  JOIN sync_runs AS s ON s.batch_id = r.batch_id JOIN ({report}) AS o ON o.batch_id = r.batch_id
), offers AS (
  SELECT * EXCLUDE (valid, outcome) FROM (SELECT DISTINCT * FROM records WHERE outcome = 'rejected')
  QUALIFY count(*) OVER (PARTITION BY batch_id, campaign_id, adset_id, ad_id, date) = 1 AND valid
), latest AS (
  SELECT * FROM offers
  QUALIFY row_number() OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at DESC, batch_id DESC) = 1
)
SELECT l.* EXCLUDE (started_at) FROM latest AS l WHERE NOT EXISTS (
  SELECT 1 FROM records AS r WHERE r.outcome = 'loaded' AND (r.started_at, r.batch_id) > (l.started_at, l.batch_id)
    AND r.campaign_id = l.campaign_id AND r.date = l.date
    AND r.adset_id IS NOT DISTINCT FROM l.adset_id AND r.ad_id IS NOT DISTINCT FROM l.ad_id
)
