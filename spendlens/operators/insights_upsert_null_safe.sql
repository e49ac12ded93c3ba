-- ad_insights after applying every landed record-file run in run order with keys that
-- compare null-safely: runs with an invalid record or a repeated key (NULL parts equal)
-- are skipped; a key's latest run overwrites names, metrics and objective of every stored
-- row of that key; a new key becomes one row whose id is hashed from its first run and key.
WITH n AS (
{normalize}
), runs AS (
  SELECT batch_id, started_at FROM sync_runs
), bad AS (
  SELECT batch_id FROM n GROUP BY batch_id HAVING NOT bool_and(valid)
  UNION
  SELECT batch_id FROM n GROUP BY batch_id, campaign_id, adset_id, ad_id, date HAVING count(*) > 1
), acc AS (
  SELECT n.*, r.started_at FROM n JOIN runs AS r ON r.batch_id = n.batch_id
  WHERE n.batch_id NOT IN (SELECT batch_id FROM bad)
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at DESC, batch_id DESC) AS last_rank,
    first_value(batch_id) OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at, batch_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_batch,
    first_value(started_at) OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at, batch_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_started
  FROM acc
), l AS (
  SELECT *, md5(concat_ws(chr(1), CAST(first_batch AS VARCHAR), coalesce(campaign_id, chr(0)), coalesce(adset_id, chr(0)),
                          coalesce(ad_id, chr(0)), coalesce(CAST(date AS VARCHAR), chr(0)))) AS h
  FROM ranked WHERE last_rank = 1
)
SELECT f.id AS id, f.campaign_id AS campaign_id, l.campaign_name AS campaign_name, f.adset_id AS adset_id, l.adset_name AS adset_name, f.ad_id AS ad_id, l.ad_name AS ad_name, f.date AS date, l.spend AS spend, l.impressions AS impressions, l.clicks AS clicks, l.conversions AS conversions, l.reach AS reach, l.cpm AS cpm, l.cpp AS cpp, l.ctr AS ctr, l.cpc AS cpc, l.objective AS objective, f.status AS status, f.created_at AS created_at
FROM ad_insights AS f JOIN l ON f.campaign_id IS NOT DISTINCT FROM l.campaign_id AND f.adset_id IS NOT DISTINCT FROM l.adset_id AND f.ad_id IS NOT DISTINCT FROM l.ad_id AND f.date IS NOT DISTINCT FROM l.date
UNION ALL
SELECT id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, date, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective, status, created_at FROM ad_insights AS f
WHERE NOT EXISTS (SELECT 1 FROM l WHERE f.campaign_id IS NOT DISTINCT FROM l.campaign_id AND f.adset_id IS NOT DISTINCT FROM l.adset_id AND f.ad_id IS NOT DISTINCT FROM l.ad_id AND f.date IS NOT DISTINCT FROM l.date)
UNION ALL
SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)) AS id, l.campaign_id AS campaign_id, l.campaign_name AS campaign_name, l.adset_id AS adset_id, l.adset_name AS adset_name, l.ad_id AS ad_id, l.ad_name AS ad_name, l.date AS date, l.spend AS spend, l.impressions AS impressions, l.clicks AS clicks, l.conversions AS conversions, l.reach AS reach, l.cpm AS cpm, l.cpp AS cpp, l.ctr AS ctr, l.cpc AS cpc, l.objective AS objective, CAST(NULL AS VARCHAR) AS status, CAST(l.first_started AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM l WHERE NOT EXISTS (SELECT 1 FROM ad_insights AS f WHERE f.campaign_id IS NOT DISTINCT FROM l.campaign_id AND f.adset_id IS NOT DISTINCT FROM l.adset_id AND f.ad_id IS NOT DISTINCT FROM l.ad_id AND f.date IS NOT DISTINCT FROM l.date)
