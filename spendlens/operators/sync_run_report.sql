-- Per extraction run: its landing, extract size and outcome. Page runs are walked from
-- page 1 along next links (records of visited pages count even when the walk fails);
-- record and column runs count their landed rows. A run fails when its walk does not end
-- at a usable last page, is empty with no records, and is rejected when a record does
-- not type or a complete key repeats.
WITH RECURSIVE p AS (
  SELECT page_id, batch_id, page_no, request_url, body, http_status = 200 AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body, '$.data') END = 'ARRAY' AS usable
  FROM insight_pages
  WHERE batch_id IN (SELECT batch_id FROM sync_runs WHERE landed_as = 'pages')
), edge AS (
  SELECT l.*, t.page_id AS succ FROM (
    SELECT *, CASE WHEN usable THEN json_extract_string(body, '$.paging.next') END AS next_url FROM p
  ) AS l LEFT JOIN (
    SELECT batch_id, request_url, arg_min(page_id, page_no * 1000000000000 + page_id) AS page_id
    FROM p GROUP BY batch_id, request_url
  ) AS t ON t.batch_id = l.batch_id AND t.request_url = l.next_url
), walk(batch_id, page_id) AS (
  SELECT batch_id, min(page_id) FROM p WHERE page_no = 1 GROUP BY batch_id
  UNION
  SELECT e.batch_id, e.succ FROM walk AS w JOIN edge AS e ON e.batch_id = w.batch_id AND e.page_id = w.page_id
  WHERE e.usable AND e.next_url IS NOT NULL AND e.succ IS NOT NULL
), visited AS (
  SELECT e.* FROM walk AS w JOIN edge AS e ON e.batch_id = w.batch_id AND e.page_id = w.page_id
), chain AS (
  SELECT batch_id,
         coalesce(sum(CASE WHEN usable THEN json_array_length(body, '$.data') ELSE 0 END), 0) AS n,
         bool_or(usable AND next_url IS NULL) AS completed
  FROM visited GROUP BY batch_id
), chain_recs AS (
  SELECT batch_id, r.campaign_id AS campaign_id, r.campaign_name AS campaign_name, r.adset_id AS adset_id, r.adset_name AS adset_name, r.ad_id AS ad_id, r.ad_name AS ad_name, r.date_start AS date_start, r.spend AS spend, r.impressions AS impressions, r.clicks AS clicks, r.conversions AS conversions, r.reach AS reach, r.cpm AS cpm, r.cpp AS cpp, r.ctr AS ctr, r.cpc AS cpc, r.objective AS objective FROM (
    SELECT batch_id, from_json(json_extract(body, '$.data[' || i || ']'), '{"campaign_id": "VARCHAR", "campaign_name": "VARCHAR", "adset_id": "VARCHAR", "adset_name": "VARCHAR", "ad_id": "VARCHAR", "ad_name": "VARCHAR", "date_start": "VARCHAR", "spend": "VARCHAR", "impressions": "VARCHAR", "clicks": "VARCHAR", "conversions": [{"action_type": "VARCHAR", "value": "VARCHAR"}], "reach": "VARCHAR", "cpm": "VARCHAR", "cpp": "VARCHAR", "ctr": "VARCHAR", "cpc": "VARCHAR", "objective": "VARCHAR"}') AS r FROM (
      SELECT batch_id, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i
      FROM visited WHERE usable AND batch_id IN (SELECT batch_id FROM chain WHERE completed)
    ) AS el
  ) AS x
), wire AS (
  SELECT batch_id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, date_start, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective FROM insight_records
  WHERE batch_id IN (SELECT batch_id FROM sync_runs WHERE landed_as = 'records')
  UNION ALL
  SELECT batch_id, campaign_id, campaign_name, adset_id, adset_name, ad_id, ad_name, date_start, spend, impressions, clicks, conversions, reach, cpm, cpp, ctr, cpc, objective FROM chain_recs
), wire_typed AS (
  SELECT batch_id, campaign_id, adset_id, ad_id,
         CASE WHEN (regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(date_start, '%Y-%m-%d') AS DATE) END AS date,
         campaign_id IS NOT NULL AND (regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL)
         AND (spend IS NULL OR (regexp_full_match(spend, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(spend AS DECIMAL(12,2)) IS NOT NULL))
         AND (impressions IS NULL OR (regexp_full_match(impressions, '-?[0-9]+') AND TRY_CAST(impressions AS INTEGER) IS NOT NULL))
         AND (clicks IS NULL OR (regexp_full_match(clicks, '-?[0-9]+') AND TRY_CAST(clicks AS INTEGER) IS NOT NULL))
         AND (reach IS NULL OR (regexp_full_match(reach, '-?[0-9]+') AND TRY_CAST(reach AS INTEGER) IS NOT NULL))
         AND (cpm IS NULL OR (regexp_full_match(cpm, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cpm AS DECIMAL(10,2)) IS NOT NULL))
         AND (cpp IS NULL OR (regexp_full_match(cpp, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cpp AS DECIMAL(10,2)) IS NOT NULL))
         AND (ctr IS NULL OR (regexp_full_match(ctr, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(ctr AS DECIMAL(7,4)) IS NOT NULL))
         AND (cpc IS NULL OR (regexp_full_match(cpc, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cpc AS DECIMAL(10,2)) IS NOT NULL))
         AND (conversions IS NULL OR (coalesce(list_bool_and(list_transform(conversions, lambda x:
            x IS NULL OR x.value IS NULL OR regexp_full_match(x.value, '-?[0-9]+(\.[0-9]+)?'))), true)
          AND conv_total = floor(conv_total) AND conv_total BETWEEN -2147483648 AND 2147483647)) AS valid
  FROM (SELECT *, coalesce(list_sum(list_transform(conversions, lambda x:
           coalesce(TRY_CAST(x.value AS DECIMAL(38,18)), 0))), 0) AS conv_total FROM wire) AS w
), positions AS (
  SELECT batch_id, campaign_id[pos] AS campaign_id, campaign_name[pos] AS campaign_name, adset_id[pos] AS adset_id, adset_name[pos] AS adset_name, ad_id[pos] AS ad_id, ad_name[pos] AS ad_name, date[pos] AS date, spend[pos] AS spend, impressions[pos] AS impressions, clicks[pos] AS clicks, conversions[pos] AS conversions, reach[pos] AS reach, cpm[pos] AS cpm, cpp[pos] AS cpp, ctr[pos] AS ctr, cpc[pos] AS cpc, objective[pos] AS objective FROM (
    SELECT *, unnest(range(1, greatest(len(campaign_id), len(campaign_name), len(adset_id), len(adset_name), len(ad_id), len(ad_name), len(date), len(spend), len(impressions), len(clicks), len(conversions), len(reach), len(cpm), len(cpp), len(ctr), len(cpc), len(objective)) + 1)) AS pos
    FROM column_batches WHERE batch_id IN (SELECT batch_id FROM sync_runs WHERE landed_as = 'columns')
  ) AS c
), column_typed AS (
  SELECT batch_id, campaign_id, adset_id, ad_id,
         CASE WHEN (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         campaign_id IS NOT NULL AND (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
         AND (spend IS NULL OR (regexp_full_match(spend, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(spend AS DECIMAL(12,2)) IS NOT NULL))
         AND (impressions IS NULL OR (regexp_full_match(impressions, '-?[0-9]+') AND TRY_CAST(impressions AS INTEGER) IS NOT NULL))
         AND (clicks IS NULL OR (regexp_full_match(clicks, '-?[0-9]+') AND TRY_CAST(clicks AS INTEGER) IS NOT NULL))
         AND (reach IS NULL OR (regexp_full_match(reach, '-?[0-9]+') AND TRY_CAST(reach AS INTEGER) IS NOT NULL))
         AND (cpm IS NULL OR (regexp_full_match(cpm, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cpm AS DECIMAL(10,2)) IS NOT NULL))
         AND (cpp IS NULL OR (regexp_full_match(cpp, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cpp AS DECIMAL(10,2)) IS NOT NULL))
         AND (ctr IS NULL OR (regexp_full_match(ctr, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(ctr AS DECIMAL(7,4)) IS NOT NULL))
         AND (cpc IS NULL OR (regexp_full_match(cpc, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cpc AS DECIMAL(10,2)) IS NOT NULL))
         AND (conversions IS NULL OR (regexp_full_match(conversions, '-?[0-9]+') AND TRY_CAST(conversions AS INTEGER) IS NOT NULL)) AS valid
  FROM positions
), typed AS (
  SELECT * FROM wire_typed UNION ALL SELECT * FROM column_typed
), checks AS (
  SELECT batch_id, bool_and(valid) AS all_valid FROM typed GROUP BY batch_id
), repeats AS (
  SELECT DISTINCT batch_id FROM typed
  WHERE campaign_id IS NOT NULL AND adset_id IS NOT NULL AND ad_id IS NOT NULL AND date IS NOT NULL
  GROUP BY batch_id, campaign_id, adset_id, ad_id, date HAVING count(*) > 1
), sizes AS (
  SELECT s.batch_id, s.landed_as,
         CAST(CASE s.landed_as
           WHEN 'records' THEN (SELECT count(*) FROM insight_records AS r WHERE r.batch_id = s.batch_id)
           WHEN 'pages' THEN coalesce((SELECT n FROM chain AS c WHERE c.batch_id = s.batch_id), 0)
           WHEN 'columns' THEN coalesce((SELECT sum(greatest(len(campaign_id), len(campaign_name), len(adset_id), len(adset_name), len(ad_id), len(ad_name), len(date), len(spend), len(impressions), len(clicks), len(conversions), len(reach), len(cpm), len(cpp), len(ctr), len(cpc), len(objective))) FROM column_batches AS b
                                         WHERE b.batch_id = s.batch_id), 0)
           ELSE 0 END AS BIGINT) AS records,
         s.landed_as = 'pages' AND NOT coalesce((SELECT completed FROM chain AS c WHERE c.batch_id = s.batch_id), false)
           AS failed
  FROM sync_runs AS s
)
SELECT z.batch_id, z.landed_as, z.records,
       CASE WHEN z.failed THEN 'failed'
            WHEN z.records = 0 THEN 'empty'
            WHEN NOT coalesce(k.all_valid, true) OR z.batch_id IN (SELECT batch_id FROM repeats) THEN 'rejected'
            ELSE 'loaded' END AS outcome
FROM sizes AS z LEFT JOIN checks AS k ON k.batch_id = z.batch_id
