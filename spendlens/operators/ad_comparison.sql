-- Click-through rates of each two ads of an ad set over the days on which both ran.
WITH sound AS (
  SELECT campaign_id, adset_id, ad_id, date, sum(impressions) AS i, sum(clicks) AS c FROM ad_insights
  WHERE adset_id IS NOT NULL AND ad_id IS NOT NULL AND impressions > 0 AND clicks BETWEEN 0 AND impressions
  GROUP BY ALL
), pairs AS (
  SELECT a.campaign_id, a.adset_id, a.ad_id AS ad_a, b.ad_id AS ad_b, count(*) AS days,
         CAST(sum(a.i) AS BIGINT) AS impressions_a, CAST(sum(a.c) AS BIGINT) AS clicks_a,
         CAST(sum(b.i) AS BIGINT) AS impressions_b, CAST(sum(b.c) AS BIGINT) AS clicks_b
  FROM sound AS a JOIN sound AS b
    ON b.campaign_id = a.campaign_id AND b.adset_id = a.adset_id AND b.date = a.date AND a.ad_id < b.ad_id
  GROUP BY ALL
), rated AS (
  SELECT *, (clicks_a + clicks_b) / (impressions_a + impressions_b) AS r FROM pairs
), scored AS (
  SELECT *, CASE WHEN r > 0 AND r < 1 THEN (clicks_a / impressions_a - clicks_b / impressions_b)
         / sqrt(r * (1 - r) * (1 / impressions_a + 1 / impressions_b)) END AS z FROM rated
)
SELECT * EXCLUDE (r), CASE WHEN z > 1.96 THEN ad_a WHEN z < -1.96 THEN ad_b END AS winner FROM scored
