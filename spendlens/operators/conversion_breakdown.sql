-- Conversions per campaign and action type, from each key's latest report. {report} is the
-- query of run outcomes and {chain} that of page records.
WITH records AS (
  SELECT s.started_at, r.* FROM (
    SELECT batch_id, 'records' AS landed_as, campaign_id, adset_id, ad_id, date_start, conversions FROM insight_records
    UNION ALL SELECT batch_id, 'pages', campaign_id, adset_id, ad_id, date_start, conversions FROM ({chain}) AS chain
  ) AS r
  JOIN sync_runs AS s ON s.batch_id = r.batch_id AND s.landed_as = r.landed_as
  WHERE s.batch_id IN (SELECT batch_id FROM ({report}) AS report WHERE outcome = 'loaded')
), latest AS (
  SELECT * FROM records
  QUALIFY (started_at, batch_id) = max((started_at, batch_id)) OVER (PARTITION BY campaign_id, adset_id, ad_id, date_start)
), actions AS (
  SELECT campaign_id, unnest(conversions) AS action FROM latest
)
SELECT campaign_id, action.action_type AS action_type,
       CAST(sum(coalesce(CAST(action.value AS DECIMAL(38,10)), 0)) AS DOUBLE) AS conversions
FROM actions WHERE action IS NOT NULL GROUP BY ALL
