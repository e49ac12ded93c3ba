-- Records of runs whose page chain, walked from page 1 along paging.next to the page of
-- the same run with that request_url, ends at a usable page without a next link.
WITH RECURSIVE p AS (
  SELECT page_id, batch_id, page_no, request_url, body,
         http_status = 200 AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body, '$.data') END = 'ARRAY' AS usable
  FROM insight_pages
), link AS (
  SELECT p.page_id, p.batch_id, p.page_no, p.usable, p.body,
         CASE WHEN p.usable THEN json_extract_string(p.body, '$.paging.next') END AS next_url
  FROM p
), target AS (
  SELECT batch_id, request_url, arg_min(page_id, page_no * 1000000000000 + page_id) AS page_id
  FROM p GROUP BY batch_id, request_url
), edge AS (
  SELECT l.*, t.page_id AS succ
  FROM link AS l LEFT JOIN target AS t ON t.batch_id = l.batch_id AND t.request_url = l.next_url
), walk(batch_id, page_id) AS (
  SELECT batch_id, min(page_id) FROM p WHERE page_no = 1 GROUP BY batch_id
  UNION
  SELECT e.batch_id, e.succ FROM walk AS w JOIN edge AS e ON e.batch_id = w.batch_id AND e.page_id = w.page_id
  WHERE e.usable AND e.next_url IS NOT NULL AND e.succ IS NOT NULL
), done AS (
  SELECT DISTINCT w.batch_id FROM walk AS w JOIN edge AS e ON e.batch_id = w.batch_id AND e.page_id = w.page_id
  WHERE e.usable AND e.next_url IS NULL
), ok AS (
  SELECT e.page_id, e.batch_id, e.body FROM edge AS e
  JOIN walk AS w ON w.batch_id = e.batch_id AND w.page_id = e.page_id
  WHERE e.batch_id IN (SELECT batch_id FROM done) AND e.usable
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
