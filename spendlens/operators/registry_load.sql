-- Registry seed entries, with created typed as a date when it is a real yyyy-MM-dd date.
SELECT entry_no, slug, title, author, description, file,
       CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(created, '%Y-%m-%d') AS DATE) END AS created_at
FROM registry_file
