-- One row per key (NULL equal to NULL): the latest created_at, ties by the greatest id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, adset_id, ad_id, date
                               ORDER BY created_at DESC, id DESC) AS rn
  FROM ad_insights
) AS r WHERE rn = 1
