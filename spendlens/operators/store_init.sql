-- The registry after seeding: stored rows, plus the first entry of each new slug
-- among the entries before the first invalid one.
WITH bad AS (
  SELECT entry_no FROM registry_file
  WHERE slug IS NULL OR title IS NULL OR author IS NULL OR description IS NULL OR file IS NULL
     OR created IS NULL OR NOT regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     OR try_strptime(created, '%Y-%m-%d') IS NULL
), cand AS (
  SELECT * FROM registry_file
  WHERE entry_no < coalesce((SELECT min(entry_no) FROM bad), 9223372036854775807)
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY entry_no) AS rn FROM cand) AS c WHERE rn = 1
)
SELECT slug, title, author, description, file, created_at FROM dashboard_registry
UNION ALL
SELECT slug, title, author, description, file, CAST(strptime(created, '%Y-%m-%d') AS DATE)
FROM firsts WHERE slug NOT IN (SELECT slug FROM dashboard_registry)
