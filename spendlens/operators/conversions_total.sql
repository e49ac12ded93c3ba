-- Conversion totals per landed record: the daily-sync rule (a NULL list counts 0)
-- and the backfill rule (a NULL list stays NULL). Values must be plain decimal
-- text; the total must be whole and within int range.
WITH r AS (
  SELECT batch_id, campaign_id, ad_id, date_start, conversions,
         coalesce(list_bool_and(list_transform(conversions, lambda x:
             x IS NULL OR x.value IS NULL OR regexp_full_match(x.value, '-?[0-9]+(\.[0-9]+)?'))), true) AS values_ok,
         coalesce(list_sum(list_transform(conversions, lambda x:
             coalesce(TRY_CAST(x.value AS DECIMAL(38,18)), 0))), 0) AS total
  FROM insight_records
), t AS (
  SELECT *, CASE WHEN values_ok AND total = floor(total) AND total BETWEEN -2147483648 AND 2147483647
                 THEN CAST(total AS INTEGER) END AS typed
  FROM r
)
SELECT batch_id, campaign_id, ad_id, date_start,
       CASE WHEN conversions IS NULL THEN 0 ELSE typed END AS conversions,
       CASE WHEN conversions IS NULL THEN NULL ELSE typed END AS conversions_backfill
FROM t
