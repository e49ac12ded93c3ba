-- Landed records typed into fact columns. Numbers must be plain decimal text,
-- integers whole-number text, dates real yyyy-MM-dd dates; invalid fields become
-- NULL and make the record invalid, as does a missing campaign_id or date_start.
WITH r AS (
  SELECT *,
         coalesce(list_bool_and(list_transform(conversions, lambda x:
             x IS NULL OR x.value IS NULL OR regexp_full_match(x.value, '-?[0-9]+(\.[0-9]+)?'))), true) AS values_ok,
         coalesce(list_sum(list_transform(conversions, lambda x:
             coalesce(TRY_CAST(x.value AS DECIMAL(38,18)), 0))), 0) AS conv_total
  FROM insight_records
), t AS (
  SELECT batch_id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, objective,
         date_start, spend AS spend_t, impressions AS impressions_t, clicks AS clicks_t, reach AS reach_t,
         cpm AS cpm_t, cpp AS cpp_t, ctr AS ctr_t, cpc AS cpc_t, conversions AS conversions_t,
         CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_start, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(spend, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(spend AS DECIMAL(12,2)) END AS spend,
         CASE WHEN regexp_full_match(impressions, '-?[0-9]+') THEN TRY_CAST(impressions AS INTEGER) END AS impressions,
         CASE WHEN regexp_full_match(clicks, '-?[0-9]+') THEN TRY_CAST(clicks AS INTEGER) END AS clicks,
         CASE WHEN conversions IS NULL THEN 0
              WHEN values_ok AND conv_total = floor(conv_total) AND conv_total BETWEEN -2147483648 AND 2147483647
              THEN CAST(conv_total AS INTEGER) END AS conversions,
         CASE WHEN regexp_full_match(reach, '-?[0-9]+') THEN TRY_CAST(reach AS INTEGER) END AS reach,
         CASE WHEN regexp_full_match(cpm, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cpm AS DECIMAL(10,2)) END AS cpm,
         CASE WHEN regexp_full_match(cpp, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cpp AS DECIMAL(10,2)) END AS cpp,
         CASE WHEN regexp_full_match(ctr, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ctr AS DECIMAL(7,4)) END AS ctr,
         CASE WHEN regexp_full_match(cpc, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cpc AS DECIMAL(10,2)) END AS cpc
  FROM r
)
SELECT batch_id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, date,
       spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective,
       campaign_id IS NOT NULL AND date IS NOT NULL
       AND (spend_t IS NULL OR spend IS NOT NULL) AND (impressions_t IS NULL OR impressions IS NOT NULL)
       AND (clicks_t IS NULL OR clicks IS NOT NULL) AND (reach_t IS NULL OR reach IS NOT NULL)
       AND (cpm_t IS NULL OR cpm IS NOT NULL) AND (cpp_t IS NULL OR cpp IS NOT NULL)
       AND (ctr_t IS NULL OR ctr IS NOT NULL) AND (cpc_t IS NULL OR cpc IS NOT NULL)
       AND conversions IS NOT NULL AS valid
FROM t
