-- Column batches zipped by position; a shorter array gives NULL past its end.
WITH p AS (
  SELECT *, unnest(range(1, greatest(
           len(campaign_id), len(campaign_name), len(adset_id), len(adset_name), len(ad_id),
           len(ad_name), len(date), len(spend), len(impressions), len(clicks), len(conversions),
           len(reach), len(cpm), len(cpp), len(ctr), len(cpc), len(objective)) + 1)) AS pos
  FROM column_batches
)
SELECT batch_id, CAST(pos AS INTEGER) AS position,
       campaign_id[pos] AS campaign_id, campaign_name[pos] AS campaign_name,
       adset_id[pos] AS adset_id, adset_name[pos] AS adset_name, ad_id[pos] AS ad_id,
       ad_name[pos] AS ad_name, date[pos] AS date, spend[pos] AS spend,
       impressions[pos] AS impressions, clicks[pos] AS clicks, conversions[pos] AS conversions,
       reach[pos] AS reach, cpm[pos] AS cpm, cpp[pos] AS cpp, ctr[pos] AS ctr, cpc[pos] AS cpc,
       objective[pos] AS objective
FROM p
