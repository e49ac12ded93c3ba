-- Every version of each key's figures in loaded runs. {extract} is the query of typed records
-- as the load jobs take them, {report} that of run outcomes.
WITH records AS (
  SELECT r.*, s.started_at FROM ({extract}) AS r JOIN sync_runs AS s ON s.batch_id = r.batch_id
  WHERE r.batch_id IN (SELECT batch_id FROM ({report}) AS report WHERE outcome = 'loaded')
), twice AS (
  SELECT batch_id FROM records GROUP BY batch_id, campaign_id, adset_id, ad_id, date HAVING count(*) > 1
), reports AS (
  SELECT *, row(campaign_name, adset_name, ad_name, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective) AS figures
  FROM records WHERE batch_id NOT IN (SELECT batch_id FROM twice)
), compared AS (
  SELECT *, lag(figures) OVER w AS earlier, row_number() OVER w AS nth FROM reports
  WINDOW w AS (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at, batch_id)
)
SELECT campaign_id, adset_id, ad_id, date, CAST(row_number() OVER w AS INTEGER) AS version, batch_id,
       started_at AS valid_from, lead(started_at) OVER w AS valid_to,
       campaign_name, adset_name, ad_name, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective
FROM compared WHERE nth = 1 OR figures IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at, batch_id)
