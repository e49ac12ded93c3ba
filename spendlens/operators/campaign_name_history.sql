-- Every exact name each campaign was reported under, with its runs and when.
SELECT r.campaign_id, r.campaign_name, count(DISTINCT r.batch_id) AS runs,
       min(s.started_at) AS first_seen, max(s.started_at) AS last_seen
FROM insight_records AS r LEFT JOIN sync_runs AS s ON s.batch_id = r.batch_id
WHERE r.campaign_id IS NOT NULL
GROUP BY r.campaign_id, r.campaign_name
