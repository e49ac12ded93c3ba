-- ad_insights after applying every landed record-file run in run order: runs with an
-- invalid record or a repeated complete key are skipped; a complete key's latest run
-- overwrites names, metrics and objective of the stored row; a new complete key becomes
-- one row; every record with a NULL key part becomes a row of its own. New ids are
-- hashed from the creating run and the key (or the run, values and occurrence).
WITH n AS (
{normalize}
), bad AS (
  SELECT batch_id FROM n GROUP BY batch_id HAVING NOT bool_and(valid)
  UNION
  SELECT batch_id FROM n WHERE campaign_id IS NOT NULL AND adset_id IS NOT NULL AND ad_id IS NOT NULL AND date IS NOT NULL
  GROUP BY batch_id, campaign_id, adset_id, ad_id, date HAVING count(*) > 1
), acc AS (
  SELECT n.*, r.started_at FROM n JOIN sync_runs AS r ON r.batch_id = n.batch_id
  WHERE n.batch_id NOT IN (SELECT batch_id FROM bad)
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at DESC, batch_id DESC) AS last_rank,
    first_value(batch_id) OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at, batch_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_batch,
    first_value(started_at) OVER (PARTITION BY campaign_id, adset_id, ad_id, date ORDER BY started_at, batch_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_started
  FROM acc WHERE campaign_id IS NOT NULL AND adset_id IS NOT NULL AND ad_id IS NOT NULL AND date IS NOT NULL
), l AS (
  SELECT *, md5(concat_ws(chr(1), CAST(first_batch AS VARCHAR), campaign_id, adset_id, ad_id,
                          CAST(date AS VARCHAR))) AS h
  FROM ranked WHERE last_rank = 1
), loose AS (
  SELECT *, md5(concat_ws(chr(1), 'loose', CAST(batch_id AS VARCHAR), coalesce(CAST(campaign_id AS VARCHAR), chr(0)), coalesce(CAST(campaign_name AS VARCHAR), chr(0)), coalesce(CAST(adset_id AS VARCHAR), chr(0)), coalesce(CAST(adset_name AS VARCHAR), chr(0)), coalesce(CAST(ad_id AS VARCHAR), chr(0)), coalesce(CAST(ad_name AS VARCHAR), chr(0)), coalesce(CAST(date AS VARCHAR), chr(0)), coalesce(CAST(spend AS VARCHAR), chr(0)), coalesce(CAST(impressions AS VARCHAR), chr(0)), coalesce(CAST(clicks AS VARCHAR), chr(0)), coalesce(CAST(conversions AS VARCHAR), chr(0)), coalesce(CAST(reach AS VARCHAR), chr(0)), coalesce(CAST(cpm AS VARCHAR), chr(0)), coalesce(CAST(cpp AS VARCHAR), chr(0)), coalesce(CAST(ctr AS VARCHAR), chr(0)), coalesce(CAST(cpc AS VARCHAR), chr(0)), coalesce(CAST(objective AS VARCHAR), chr(0)), CAST(occurrence AS VARCHAR))) AS h FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, date, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective) AS occurrence
    FROM acc WHERE NOT (campaign_id IS NOT NULL AND adset_id IS NOT NULL AND ad_id IS NOT NULL AND date IS NOT NULL)
  ) AS o
)
SELECT f.id AS id, f.campaign_id AS campaign_id, l.campaign_name AS campaign_name, f.adset_id AS adset_id, l.adset_name AS adset_name, f.ad_id AS ad_id, l.ad_name AS ad_name, f.date AS date, l.spend AS spend, l.impressions AS impressions, l.clicks AS clicks, l.conversions AS conversions, l.reach AS reach, l.cpm AS cpm, l.cpp AS cpp, l.ctr AS ctr, l.cpc AS cpc, l.objective AS objective, f.status AS status, f.created_at AS created_at
FROM ad_insights AS f JOIN l ON f.campaign_id = l.campaign_id AND f.adset_id = l.adset_id AND f.ad_id = l.ad_id AND f.date = l.date
UNION ALL
SELECT id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, date, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective, status, created_at FROM ad_insights AS f
WHERE NOT EXISTS (SELECT 1 FROM l WHERE f.campaign_id = l.campaign_id AND f.adset_id = l.adset_id AND f.ad_id = l.ad_id AND f.date = l.date)
UNION ALL
SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)) AS id, l.campaign_id AS campaign_id, l.campaign_name AS campaign_name, l.adset_id AS adset_id, l.adset_name AS adset_name, l.ad_id AS ad_id, l.ad_name AS ad_name, l.date AS date, l.spend AS spend, l.impressions AS impressions, l.clicks AS clicks, l.conversions AS conversions, l.reach AS reach, l.cpm AS cpm, l.cpp AS cpp, l.ctr AS ctr, l.cpc AS cpc, l.objective AS objective, CAST(NULL AS VARCHAR) AS status, CAST(l.first_started AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM l WHERE NOT EXISTS (SELECT 1 FROM ad_insights AS f WHERE f.campaign_id = l.campaign_id AND f.adset_id = l.adset_id AND f.ad_id = l.ad_id AND f.date = l.date)
UNION ALL
SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)) AS id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, date, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective, CAST(NULL AS VARCHAR) AS status, CAST(started_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at FROM loose
