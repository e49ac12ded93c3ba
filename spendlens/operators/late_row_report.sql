-- Landed records dated outside their run's requested range, per run and date.
SELECT r.batch_id, CAST(try_strptime(r.date_start, '%Y-%m-%d') AS DATE) AS date, s.since, s.until, count(*) AS rows
FROM insight_records AS r JOIN sync_runs AS s ON s.batch_id = r.batch_id
WHERE regexp_full_match(r.date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(r.date_start, '%Y-%m-%d') IS NOT NULL
  AND (s.since > s.until
       OR CAST(try_strptime(r.date_start, '%Y-%m-%d') AS DATE) < s.since
       OR CAST(try_strptime(r.date_start, '%Y-%m-%d') AS DATE) > s.until)
GROUP BY 1, 2, 3, 4
