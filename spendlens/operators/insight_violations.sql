-- Per landed run and rule, the records breaking it (a record can break several).
WITH n AS (
  SELECT batch_id,
    campaign_id IS NULL AS missing_campaign_id,
    date_start IS NULL OR NOT regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR try_strptime(date_start, '%Y-%m-%d') IS NULL AS bad_date,
    (spend IS NOT NULL AND (NOT regexp_full_match(spend, '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(spend AS DECIMAL(12,2)) IS NULL))
    OR (impressions IS NOT NULL AND (NOT regexp_full_match(impressions, '-?[0-9]+') OR TRY_CAST(impressions AS INTEGER) IS NULL))
    OR (clicks IS NOT NULL AND (NOT regexp_full_match(clicks, '-?[0-9]+') OR TRY_CAST(clicks AS INTEGER) IS NULL))
    OR (reach IS NOT NULL AND (NOT regexp_full_match(reach, '-?[0-9]+') OR TRY_CAST(reach AS INTEGER) IS NULL))
    OR (cpm IS NOT NULL AND (NOT regexp_full_match(cpm, '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(cpm AS DECIMAL(10,2)) IS NULL))
    OR (cpp IS NOT NULL AND (NOT regexp_full_match(cpp, '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(cpp AS DECIMAL(10,2)) IS NULL))
    OR (ctr IS NOT NULL AND (NOT regexp_full_match(ctr, '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(ctr AS DECIMAL(7,4)) IS NULL))
    OR (cpc IS NOT NULL AND (NOT regexp_full_match(cpc, '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(cpc AS DECIMAL(10,2)) IS NULL))
      AS bad_number,
    conversions IS NOT NULL AND NOT coalesce(
      list_bool_and(list_transform(conversions, lambda x:
        x IS NULL OR x.value IS NULL OR regexp_full_match(x.value, '-?[0-9]+(\.[0-9]+)?'))), true) AS bad_values,
    coalesce(list_sum(list_transform(conversions, lambda x: coalesce(TRY_CAST(x.value AS DECIMAL(38,18)), 0))), 0) AS conv_total
  FROM insight_records
), f AS (
  SELECT *, bad_values OR conv_total <> floor(conv_total)
            OR conv_total NOT BETWEEN -2147483648 AND 2147483647 AS bad_conversions
  FROM n
)
SELECT batch_id, 'missing_campaign_id' AS rule, count(*) AS rows FROM f WHERE missing_campaign_id GROUP BY batch_id
UNION ALL
SELECT batch_id, 'bad_date', count(*) FROM f WHERE bad_date GROUP BY batch_id
UNION ALL
SELECT batch_id, 'bad_number', count(*) FROM f WHERE bad_number GROUP BY batch_id
UNION ALL
SELECT batch_id, 'bad_conversions', count(*) FROM f WHERE bad_conversions GROUP BY batch_id
UNION ALL
SELECT batch_id, 'repeated_key', CAST(sum(cnt) AS BIGINT) FROM (
  SELECT batch_id, count(*) AS cnt FROM insight_records
  WHERE campaign_id IS NOT NULL AND adset_id IS NOT NULL AND ad_id IS NOT NULL AND date_start IS NOT NULL
  GROUP BY batch_id, campaign_id, adset_id, ad_id, date_start HAVING count(*) > 1
) AS k GROUP BY batch_id
