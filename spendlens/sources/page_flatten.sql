-- One row per record of every usable landed page (status 200, well-formed JSON with a
-- data array); numbers keep their text, absent fields are NULL.
WITH ok AS (
  SELECT page_id, batch_id, body FROM insight_pages
  WHERE http_status = 200 AND json_valid(body)
          AND CASE WHEN json_valid(body) THEN json_type(body, '$.data') END = 'ARRAY'
), el AS (
  SELECT page_id, batch_id, body,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i
  FROM ok
), rec AS (
  SELECT page_id, batch_id, CAST(i + 1 AS INTEGER) AS position,
         from_json(json_extract(body, '$.data[' || i || ']'), '{"campaign_id": "VARCHAR", "campaign_name": "VARCHAR", "adset_id": "VARCHAR", "adset_name": "VARCHAR", "ad_id": "VARCHAR", "ad_name": "VARCHAR", "date_start": "VARCHAR", "spend": "VARCHAR", "impressions": "VARCHAR", "clicks": "VARCHAR", "conversions": [{"action_type": "VARCHAR", "value": "VARCHAR"}], "reach": "VARCHAR", "cpm": "VARCHAR", "cpp": "VARCHAR", "ctr": "VARCHAR", "cpc": "VARCHAR", "objective": "VARCHAR"}') AS r
  FROM el
)
SELECT page_id, batch_id, position,
       r.campaign_id AS campaign_id,
       r.campaign_name AS campaign_name,
       r.adset_id AS adset_id,
       r.adset_name AS adset_name,
       r.ad_id AS ad_id,
       r.ad_name AS ad_name,
       r.date_start AS date_start,
       r.spend AS spend,
       r.impressions AS impressions,
       r.clicks AS clicks,
       r.conversions AS conversions,
       r.reach AS reach,
       r.cpm AS cpm,
       r.cpp AS cpp,
       r.ctr AS ctr,
       r.cpc AS cpc,
       r.objective AS objective
FROM rec
