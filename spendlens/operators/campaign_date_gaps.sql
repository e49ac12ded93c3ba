-- Days strictly inside each campaign's life with no fact row for it.
WITH b AS (SELECT campaign_id, min(date) AS lo, max(date) AS hi FROM ad_insights GROUP BY campaign_id),
d AS (
  SELECT campaign_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS date
  FROM b WHERE hi - lo > 1
)
SELECT campaign_id, date FROM d
WHERE NOT EXISTS (SELECT 1 FROM ad_insights AS a WHERE a.campaign_id = d.campaign_id AND a.date = d.date)
