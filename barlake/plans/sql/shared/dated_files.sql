-- The source files whose key starts with a real date.
SELECT *,
       CASE WHEN regexp_matches(object_key, '^\d{4}-\d\d-\d\d') AND object_key >= '0001'
            THEN try_cast(left(object_key, 10) AS DATE) END AS source_date
FROM source_files
WHERE source_date IS NOT NULL
