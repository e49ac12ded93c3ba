-- Unbroken ranges of dates that no run of the account requested, or that the last run which
-- did failed to load. {report} is the query of run outcomes.
WITH asked AS (
  SELECT s.account_id, CAST(unnest(generate_series(s.since, s.until, INTERVAL 1 DAY)) AS DATE) AS date,
         s.started_at, s.batch_id, r.outcome
  FROM sync_runs AS s JOIN ({report}) AS r ON r.batch_id = s.batch_id WHERE s.since <= s.until
), state AS (
  SELECT account_id, date, arg_max(outcome, (started_at, batch_id)) AS outcome FROM asked GROUP BY ALL
), days AS (
  SELECT account_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM state GROUP BY account_id
), open AS (
  SELECT d.account_id, d.date, d.date - CAST(row_number() OVER (PARTITION BY d.account_id ORDER BY d.date) AS INTEGER) AS stretch
  FROM days AS d LEFT JOIN state AS s ON s.account_id = d.account_id AND s.date = d.date
  WHERE s.outcome IS NULL OR s.outcome IN ('rejected', 'failed')
)
SELECT account_id, min(date) AS since, max(date) AS until FROM open GROUP BY account_id, stretch
