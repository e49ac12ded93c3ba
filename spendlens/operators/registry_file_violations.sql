-- Seed entries breaking a seeding rule; first_stop marks the lowest such entry.
WITH r AS (
  SELECT entry_no, 'missing_slug' AS rule FROM registry_file WHERE slug IS NULL
  UNION ALL SELECT entry_no, 'missing_title' FROM registry_file WHERE title IS NULL
  UNION ALL SELECT entry_no, 'missing_author' FROM registry_file WHERE author IS NULL
  UNION ALL SELECT entry_no, 'missing_description' FROM registry_file WHERE description IS NULL
  UNION ALL SELECT entry_no, 'missing_file' FROM registry_file WHERE file IS NULL
  UNION ALL SELECT entry_no, 'bad_created' FROM registry_file
    WHERE created IS NULL OR NOT regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR try_strptime(created, '%Y-%m-%d') IS NULL
)
SELECT entry_no, rule, entry_no = (SELECT min(entry_no) FROM r) AS first_stop FROM r
